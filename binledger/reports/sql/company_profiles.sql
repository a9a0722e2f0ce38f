-- Each tenant that has a leader and a lease, with each of its contact persons.
WITH reachable AS (
    SELECT DISTINCT company_id, contact_id
    FROM company_links JOIN companies USING (company_id) JOIN contacts USING (contact_id)
    WHERE link_type = 'contact'
)
SELECT company_id AS id, short_name, inn, is_subsidiary, t.leader.full_name AS leader,
       t.leader.job_title AS job_title, t.lease.num AS contract,
       p.full_name AS contact, tel_num AS contact_num
FROM reachable JOIN companies t USING (company_id) JOIN contacts p USING (contact_id)
WHERE t.leader IS NOT NULL AND t.lease IS NOT NULL
ORDER BY id, contact_num NULLS FIRST, contact NULLS FIRST
