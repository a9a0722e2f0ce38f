-- The three tenants with the most April 2025 volume at each workshop.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN users USING (trash_can_id)
),
volumes AS (
    SELECT workshop_id, id, short_name, coalesce(sum(value), 0)::DECIMAL(20, 2) AS volume
    FROM charges WHERE month = DATE '2025-04-01' AND workshop_id IS NOT NULL GROUP BY ALL
)
SELECT workshop_id,
       (row_number() OVER (PARTITION BY workshop_id ORDER BY volume DESC, id))::INT AS num,
       id, short_name, volume
FROM volumes QUALIFY num <= 3
