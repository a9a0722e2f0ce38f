-- The links between companies and containers after both are renumbered.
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
),
container_checked AS (
    SELECT DISTINCT seq, trash_can_id, new_trash_can_id,
           CASE WHEN NOT EXISTS (FROM trash_cans WHERE trash_can_id = m.trash_can_id)
                    THEN 'not_found'
                WHEN coalesce(new_trash_can_id, -1) < 0
                    OR new_trash_can_id IN (SELECT trash_can_id FROM trash_cans) THEN 'bad_id'
           END AS fault
    FROM master_changes m WHERE target = 'trash_cans' AND op = 'rekey'
),
container_rekeys AS (
    SELECT seq, trash_can_id, new_trash_can_id, coalesce(fault, if(
        seq = min(seq) OVER (PARTITION BY fault, trash_can_id)
            AND seq = min(seq) OVER (PARTITION BY fault, new_trash_can_id),
        'applied', 'conflict'
    )) AS status
    FROM container_checked
)
SELECT coalesce(new_company_id, company_id) AS company_id,
       coalesce(new_trash_can_id, trash_can_id) AS trash_can_id
FROM trash_cans_companies
LEFT JOIN (FROM company_rekeys WHERE status = 'applied') USING (company_id)
LEFT JOIN (FROM container_rekeys WHERE status = 'applied') USING (trash_can_id)
