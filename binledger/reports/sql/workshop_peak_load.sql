-- Each workshop's heaviest seven days.
WITH emptied AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN trash_cans USING (trash_can_id)
),
days AS (
    SELECT workshop_id, dump_date, count(*) AS pickups, coalesce(sum(value), 0) AS volume
    FROM emptied JOIN workshops USING (workshop_id) WHERE dump_date IS NOT NULL GROUP BY ALL
),
loads AS (
    SELECT workshop_id, e.dump_date AS peak_end, sum(d.volume)::DECIMAL(20, 2) AS peak_volume,
           sum(d.pickups)::BIGINT AS peak_pickups
    FROM days e JOIN days d USING (workshop_id)
    WHERE e.dump_date - d.dump_date BETWEEN 0 AND 6 GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY workshop_id) AS active_days FROM loads
QUALIFY row_number() OVER (PARTITION BY workshop_id ORDER BY peak_volume DESC, peak_end) = 1
