-- The recyclable part of each tenant's monthly volume.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN users USING (trash_can_id)
)
SELECT id, month, coalesce(sum(value), 0)::DECIMAL(20, 2) AS volume,
       coalesce(sum(value) FILTER (category_id IN (1, 2, 3, 4)), 0)::DECIMAL(20, 2)
           AS recyclable_volume,
       recyclable_volume::DOUBLE / nullif(volume, 0)::DOUBLE AS recycling_rate
FROM charges WHERE month IS NOT NULL GROUP BY id, month
