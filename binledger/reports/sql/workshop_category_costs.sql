-- All-time volume and amount per workshop and category.
WITH emptied AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN trash_cans USING (trash_can_id)
)
SELECT workshop_id, category_id, sum(value)::DECIMAL(20, 2) AS volume,
       sum(total_amount)::DECIMAL(20, 2) AS amount
FROM emptied GROUP BY ALL
