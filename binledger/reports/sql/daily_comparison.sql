-- Each day's pickups beside those of the same day a month earlier.
WITH days AS (
    SELECT dump_date, count(*) AS pickups FROM coming_out WHERE dump_date IS NOT NULL GROUP BY 1
)
SELECT d.dump_date, d.pickups, (d.dump_date - INTERVAL 1 MONTH)::DATE AS compared_date,
       coalesce(e.pickups, 0) AS compared_pickups
FROM days d LEFT JOIN days e ON e.dump_date = d.dump_date - INTERVAL 1 MONTH
