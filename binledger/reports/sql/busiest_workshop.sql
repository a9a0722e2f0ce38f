-- The workshop id with the most volume in April 2025.
WITH emptied AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN trash_cans USING (trash_can_id)
),
ranking AS (
    SELECT row_number() OVER (ORDER BY sum(value) DESC, workshop_id) AS num, workshop_id,
           sum(value)::DECIMAL(20, 2) AS volume
    FROM emptied
    WHERE month = DATE '2025-04-01' AND value IS NOT NULL AND workshop_id IS NOT NULL
    GROUP BY workshop_id
)
SELECT workshop_id, volume FROM ranking WHERE num = 1
