-- The recyclable categories by their April 2025 volume.
WITH emptied AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN trash_cans USING (trash_can_id)
),
recycled AS (
    SELECT min(p.category_name) AS category_name, sum(value)::DECIMAL(20, 2) AS sum_value
    FROM emptied JOIN price_list p USING (category_id)
    WHERE month = DATE '2025-04-01' AND category_id IN (1, 2, 3, 4)
    GROUP BY translate(lower(p.category_name), 'éё', 'eе')
)
SELECT (row_number() OVER ranking)::INT AS num, * FROM recycled
WINDOW ranking AS (ORDER BY sum_value DESC NULLS LAST, category_name NULLS FIRST)
