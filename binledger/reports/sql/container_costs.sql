-- What every container cost in April 2025.
WITH emptied AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN trash_cans USING (trash_can_id)
)
SELECT trash_can_id,
       coalesce(sum(total_amount) FILTER (month = DATE '2025-04-01'), 0)::DECIMAL(20, 2) AS amount
FROM trash_cans LEFT JOIN emptied USING (trash_can_id) GROUP BY 1
