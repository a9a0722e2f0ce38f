-- One row for each tax id that several companies share, folded into its first holder.
WITH linked AS (
    SELECT inn, count(DISTINCT trash_can_id) AS containers,
           count(DISTINCT workshop_id) FILTER (link_type = 'workshop') AS workshops,
           count(DISTINCT waste_id) FILTER (link_type = 'waste') AS waste_types,
           count(DISTINCT contact_id) FILTER (link_type = 'contact') AS contacts
    FROM companies
    LEFT JOIN (FROM trash_cans_companies UNION ALL BY NAME FROM company_links) USING (company_id)
    GROUP BY inn
),
merged AS (
    SELECT inn, min(c.company_id) AS company_id, list_sort(list(c.company_id))[2:] AS merged_ids,
           arg_min(c.leader, c.company_id).full_name AS leader,
           arg_min(c.lease, c.company_id).num AS contract
    FROM companies c GROUP BY inn HAVING count(*) > 1
)
SELECT * FROM merged JOIN linked USING (inn)
