-- Every unpaid pickup with each tenant that owes it.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN users USING (trash_can_id)
)
SELECT id, short_name, dump_date AS date, total_amount AS bill, 'not paid' AS status
FROM charges WHERE NOT is_paid ORDER BY id, date NULLS FIRST
