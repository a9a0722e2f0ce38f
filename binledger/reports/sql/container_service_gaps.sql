-- How regularly each container was emptied up to 2025-04-30.
WITH days AS (
    SELECT trash_can_id, dump_date,
           dump_date - lag(dump_date) OVER (PARTITION BY trash_can_id ORDER BY dump_date) AS gap
    FROM coming_out WHERE dump_date <= DATE '2025-04-30' GROUP BY trash_can_id, dump_date
)
SELECT trash_can_id, count(dump_date) AS service_days, max(dump_date) AS last_date,
       (DATE '2025-04-30' - max(dump_date))::INT AS idle_days,
       median(gap)::DOUBLE AS median_gap, max(gap)::INT AS longest_gap
FROM trash_cans LEFT JOIN days USING (trash_can_id) GROUP BY trash_can_id
