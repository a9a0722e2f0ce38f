-- The April 2025 pickups of recyclable waste.
WITH emptied AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN trash_cans USING (trash_can_id)
)
SELECT coming_out_id, dump_date, trash_can_id, category_id, value
FROM emptied WHERE month = DATE '2025-04-01' AND category_id IN (1, 2, 3, 4)
