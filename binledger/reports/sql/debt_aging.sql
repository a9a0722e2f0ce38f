-- Each tenant's debt by its age on 2025-04-30.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN users USING (trash_can_id)
),
owed AS (
    SELECT id, dump_date, total_amount AS due, DATE '2025-04-30' - dump_date AS age
    FROM charges WHERE NOT is_paid
)
SELECT id, coalesce(sum(due) FILTER (age <= 30), 0)::DECIMAL(20, 2) AS days_0_30,
       coalesce(sum(due) FILTER (age BETWEEN 31 AND 60), 0)::DECIMAL(20, 2) AS days_31_60,
       coalesce(sum(due) FILTER (age BETWEEN 61 AND 90), 0)::DECIMAL(20, 2) AS days_61_90,
       coalesce(sum(due) FILTER (age > 90), 0)::DECIMAL(20, 2) AS days_over_90,
       coalesce(sum(due) FILTER (age IS NULL), 0)::DECIMAL(20, 2) AS undated,
       coalesce(sum(due), 0)::DECIMAL(20, 2) AS debt, min(dump_date) AS oldest_date
FROM owed GROUP BY id
