-- Runs of three or more months in each of which a tenant left debt.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN users USING (trash_can_id)
),
months AS (
    SELECT id, month, sum(total_amount) AS debt,
           lag(month) OVER (PARTITION BY id ORDER BY month) + INTERVAL 1 MONTH
               IS DISTINCT FROM month AS starts
    FROM charges WHERE NOT is_paid AND month IS NOT NULL GROUP BY id, month
),
runs AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY id ORDER BY month) AS run FROM months
)
SELECT id, min(month) AS first_month, max(month) AS last_month, count(*)::INT AS months,
       coalesce(sum(debt), 0)::DECIMAL(20, 2) AS debt
FROM runs GROUP BY id, run HAVING count(*) >= 3
