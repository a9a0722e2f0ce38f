-- Each tenant's April 2025 volume against March.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN users USING (trash_can_id)
),
volumes AS (
    SELECT id, coalesce(sum(value) FILTER (month(month) = 3), 0)::DECIMAL(20, 2) AS previous_volume,
           coalesce(sum(value) FILTER (month(month) = 4), 0)::DECIMAL(20, 2) AS current_volume
    FROM charges WHERE month IN (DATE '2025-03-01', DATE '2025-04-01') GROUP BY id
)
SELECT *, (current_volume - previous_volume)::DECIMAL(21, 2) AS difference,
       difference::DOUBLE / nullif(previous_volume, 0)::DOUBLE AS change_ratio
FROM volumes
