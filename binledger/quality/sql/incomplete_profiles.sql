-- The tenants that lack a leader, a lease or a contact.
WITH reachable AS (
    SELECT DISTINCT company_id, contact_id
    FROM company_links JOIN companies USING (company_id) JOIN contacts USING (contact_id)
    WHERE link_type = 'contact'
)
SELECT * FROM (
    SELECT company_id AS id, short_name, leader IS NULL AS no_leader, lease IS NULL AS no_lease,
           company_id NOT IN (SELECT company_id FROM reachable) AS no_contact
    FROM companies
) WHERE no_leader OR no_lease OR no_contact
