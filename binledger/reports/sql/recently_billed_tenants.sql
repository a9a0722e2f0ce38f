-- The tenants billed in March or April 2025.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN users USING (trash_can_id)
)
SELECT DISTINCT id, short_name FROM charges WHERE month IN (DATE '2025-03-01', DATE '2025-04-01')
