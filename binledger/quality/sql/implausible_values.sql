-- Each register value that fits its type but cannot be right.
WITH audited (table_name, row_id, created_at, updated_at) AS (
    SELECT 'companies', company_id, created_at, updated_at FROM companies
    UNION ALL
    SELECT 'leaders_of_companies', company_id, leader.created_at, leader.updated_at FROM companies
    UNION ALL SELECT 'lease_contract', company_id, lease.created_at, lease.updated_at FROM companies
    UNION ALL SELECT 'trash_cans', trash_can_id, created_at, updated_at FROM trash_cans
),
catalogue AS (
    SELECT *, translate(fkko_num, '123456789', '000000000') = '0 00 000 00 00 0' AS well_formed
    FROM type_of_waste
)
SELECT table_name, row_id, 'updated_at' AS column_name, 'before_creation' AS rule
FROM audited WHERE updated_at < created_at
UNION ALL SELECT 'trash_cans', trash_can_id, 'value', 'not_positive'
FROM trash_cans WHERE value <= 0
UNION ALL SELECT 'type_of_waste', waste_id, 'fkko_num', 'malformed'
FROM catalogue WHERE NOT well_formed
UNION ALL SELECT 'type_of_waste', waste_id, 'hazard_class', 'out_of_range'
FROM catalogue WHERE hazard_class NOT BETWEEN 1 AND 5
UNION ALL SELECT 'type_of_waste', waste_id, 'hazard_class', 'contradicts_code'
FROM catalogue WHERE well_formed AND right(fkko_num, 1) <> hazard_class::TEXT
