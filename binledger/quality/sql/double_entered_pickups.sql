-- Containers charged more than once on one day.
WITH entered AS (
    SELECT *,
           coming_out_id > min(coming_out_id) OVER (PARTITION BY trash_can_id, dump_date) AS extra
    FROM coming_out WHERE trash_can_id IS NOT NULL AND dump_date IS NOT NULL
)
SELECT trash_can_id, dump_date, count(*) AS entries, min(coming_out_id) AS first_id,
       coalesce(sum(total_amount) FILTER (extra), 0)::DECIMAL(20, 2) AS extra_amount,
       coalesce(sum(total_amount) FILTER (extra AND NOT is_paid), 0)::DECIMAL(20, 2) AS extra_unpaid
FROM entered GROUP BY ALL HAVING count(*) > 1
