-- Each tenant name's April 2025 bill minus that of March of every year.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN users USING (trash_can_id)
),
later AS (
    SELECT translate(lower(short_name), 'éё', 'eе') AS name_key, min(short_name) AS name,
           count(*) AS pickups, sum(total_amount)::DECIMAL(20, 2) AS amount
    FROM charges WHERE month = DATE '2025-04-01' GROUP BY 1
),
earlier AS (
    SELECT translate(lower(short_name), 'éё', 'eе') AS name_key, min(short_name) AS name,
           count(*) AS pickups, sum(total_amount)::DECIMAL(20, 2) AS amount
    FROM charges WHERE month(dump_date) = 3 GROUP BY 1
)
SELECT DISTINCT least(later.name, earlier.name) AS name,
       (coalesce(later.amount, 0) - coalesce(earlier.amount, 0))::DECIMAL(21, 2) AS difference
FROM later FULL JOIN earlier USING (name_key)
ORDER BY 2 DESC, 1 NULLS FIRST
