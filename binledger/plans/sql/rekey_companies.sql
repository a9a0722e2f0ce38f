-- Every request for a new company id, with its status and the links it moves.
WITH company_checked AS (
    SELECT DISTINCT seq, company_id, new_company_id,
           CASE WHEN NOT EXISTS (FROM companies WHERE company_id = m.company_id)
                    THEN 'not_found'
                WHEN coalesce(new_company_id, -1) < 0
                    OR new_company_id IN (SELECT company_id FROM companies) THEN 'bad_id'
           END AS fault
    FROM master_changes m WHERE target = 'companies' AND op = 'rekey'
),
company_rekeys AS (
    SELECT seq, company_id, new_company_id, coalesce(fault, if(
        seq = min(seq) OVER (PARTITION BY fault, company_id)
            AND seq = min(seq) OVER (PARTITION BY fault, new_company_id),
        'applied', 'conflict'
    )) AS status
    FROM company_checked
)
SELECT *,
       (SELECT count(*) FROM trash_cans_companies
        WHERE company_id = r.company_id AND status = 'applied') AS container_links,
       (SELECT count(*) FROM company_links
        WHERE company_id = r.company_id AND status = 'applied') AS other_links
FROM company_rekeys r
