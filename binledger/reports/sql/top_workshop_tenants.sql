-- The tenants of the busiest workshop of April 2025.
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
),
occupants AS (
    SELECT DISTINCT company_id, workshop_id
    FROM company_links JOIN companies USING (company_id)
    WHERE link_type = 'workshop'
)
SELECT short_name
FROM ranking JOIN occupants USING (workshop_id) JOIN companies USING (company_id)
WHERE num = 1 ORDER BY translate(lower(short_name), 'éё', 'eе') NULLS FIRST, short_name
