-- Volume and cost by month, category and workshop, with subtotals.
WITH emptied AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN trash_cans USING (trash_can_id)
)
SELECT CASE grouping(month, category_id, workshop_id)
           WHEN 0 THEN 'workshop' WHEN 1 THEN 'category' WHEN 3 THEN 'month' ELSE 'all'
       END AS level,
       month, category_id, workshop_id, count(*) AS pickups,
       count(DISTINCT trash_can_id) AS containers,
       coalesce(sum(value), 0)::DECIMAL(20, 2) AS volume,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS amount
FROM emptied GROUP BY ROLLUP (month, category_id, workshop_id) HAVING count(*) > 0
