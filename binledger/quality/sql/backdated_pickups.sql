-- Pickups dated over 14 days before the latest date entered ahead of them.
SELECT *, (log_date - dump_date)::INT AS days_late,
       dump_date < date_trunc('month', log_date) AS earlier_month
FROM (
    SELECT coming_out_id, dump_date, max(dump_date) OVER entered_before AS log_date FROM coming_out
    WINDOW entered_before AS (
        ORDER BY coming_out_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
) WHERE days_late > 14
