-- A summary of each month of the log.
SELECT date_trunc('month', dump_date)::DATE AS month, count(*) AS pickups,
       sum(total_amount)::DECIMAL(20, 2) AS amount,
       min(coming_out_id) AS first_id, max(coming_out_id) AS last_id
FROM coming_out GROUP BY 1
