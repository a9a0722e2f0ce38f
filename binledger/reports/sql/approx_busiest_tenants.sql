-- The tenants behind at least 0.5% of a month's billed pickups.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN users USING (trash_can_id)
)
SELECT month, id, count(*) AS pickups,
       (sum(count(*)) OVER (PARTITION BY month))::BIGINT AS month_pickups
FROM charges WHERE month IS NOT NULL GROUP BY month, id
QUALIFY pickups * 200 >= month_pickups
