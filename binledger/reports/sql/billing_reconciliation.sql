-- Why each month's bills differ from its log.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
sizes AS (
    SELECT trash_can_id, count(*) AS n FROM users GROUP BY 1
)
SELECT date_trunc('month', dump_date)::DATE AS month, count(*) AS pickups,
       count(*) - count(total_amount) AS unpriced,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS logged,
       coalesce(sum(total_amount) FILTER (n IS NULL), 0)::DECIMAL(20, 2) AS unbilled,
       coalesce(sum(total_amount * (n - 1)), 0)::DECIMAL(20, 2) AS billed_again,
       coalesce(sum(total_amount * n), 0)::DECIMAL(20, 2) AS billed
FROM coming_out LEFT JOIN sizes USING (trash_can_id) GROUP BY 1
