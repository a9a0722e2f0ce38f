-- Lines and total of the three reports of every month.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN users USING (trash_can_id)
),
emptied AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN trash_cans USING (trash_can_id)
),
entries AS (
    SELECT month, 'bills' AS report, id AS line, total_amount AS amount FROM charges
    UNION ALL
    SELECT month, 'workshop_volumes', workshop_id, value
    FROM emptied JOIN workshops USING (workshop_id)
    UNION ALL
    SELECT month, 'recycling', category_id, value
    FROM emptied JOIN price_list USING (category_id) WHERE category_id IN (1, 2, 3, 4)
)
SELECT month, report, count(DISTINCT line) AS line_count, sum(amount)::DECIMAL(20, 2) AS total
FROM entries WHERE month IS NOT NULL GROUP BY ALL
