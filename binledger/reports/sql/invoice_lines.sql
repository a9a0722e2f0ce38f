-- Each tenant's April 2025 bill by waste category.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN users USING (trash_can_id)
),
lines AS (
    SELECT id, category_id, count(*) AS pickups, coalesce(sum(value), 0)::DECIMAL(20, 2) AS volume,
           coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS amount,
           count(*) - count(total_amount) AS unpriced
    FROM charges WHERE month = DATE '2025-04-01' GROUP BY ALL
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY category_id NULLS LAST))::INT AS line_no,
       category_id, category_name, pickups, volume, amount, unpriced,
       (sum(amount) OVER (PARTITION BY id))::DECIMAL(20, 2) AS invoice_total
FROM lines LEFT JOIN price_list USING (category_id)
