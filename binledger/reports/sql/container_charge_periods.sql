-- Each container's runs of pickups at one amount.
WITH compared AS (
    SELECT *, lag(total_amount) OVER (PARTITION BY trash_can_id ORDER BY dump_date, coming_out_id)
                  IS DISTINCT FROM total_amount AS starts
    FROM coming_out
    WHERE trash_can_id IS NOT NULL AND dump_date IS NOT NULL AND total_amount IS NOT NULL
),
numbered AS (
    SELECT *, count(nullif(starts, false))
                  OVER (PARTITION BY trash_can_id ORDER BY dump_date, coming_out_id) AS period_no
    FROM compared
)
SELECT trash_can_id, period_no, total_amount, min(dump_date) AS first_date,
       max(dump_date) AS last_date, count(*) AS pickups,
       lag(total_amount) OVER (PARTITION BY trash_can_id ORDER BY period_no) AS previous_amount
FROM numbered GROUP BY trash_can_id, period_no, total_amount
