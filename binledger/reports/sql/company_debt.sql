-- Each tenant's unpaid total.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN users USING (trash_can_id)
)
SELECT id, short_name, sum(total_amount)::DECIMAL(20, 2) AS debt
FROM charges WHERE NOT is_paid GROUP BY ALL ORDER BY id
