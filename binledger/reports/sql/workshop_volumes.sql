-- April 2025 volume per workshop number and name.
WITH emptied AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN trash_cans USING (trash_can_id)
)
SELECT number, min(w.name) AS name, sum(value)::DECIMAL(20, 2) AS total
FROM emptied JOIN workshops w USING (workshop_id)
WHERE month = DATE '2025-04-01'
GROUP BY number, translate(lower(w.name), 'éё', 'eе')
ORDER BY 3 DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST
