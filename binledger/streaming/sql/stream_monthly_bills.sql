-- Every tenant's bill for every month.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN users USING (trash_can_id)
)
SELECT id, month, count(*) AS pickups, sum(total_amount)::DECIMAL(20, 2) AS bill
FROM charges WHERE month IS NOT NULL GROUP BY ALL
