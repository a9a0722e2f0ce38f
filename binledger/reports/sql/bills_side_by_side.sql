-- The March and April 2025 bills of each tenant name billed in either month.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN users USING (trash_can_id)
),
later AS (
    SELECT translate(lower(short_name), 'éё', 'eе') AS name_key, min(short_name) AS name,
           count(*) AS pickups, sum(total_amount)::DECIMAL(20, 2) AS amount
    FROM charges WHERE month = DATE '2025-04-01' GROUP BY 1
),
earlier AS (
    SELECT translate(lower(short_name), 'éё', 'eе') AS name_key, min(short_name) AS name,
           count(*) AS pickups, sum(total_amount)::DECIMAL(20, 2) AS amount
    FROM charges WHERE month = DATE '2025-03-01' GROUP BY 1
)
SELECT least(later.name, earlier.name) AS name,
       earlier.amount AS previous_bill, later.amount AS current_bill
FROM earlier FULL JOIN later USING (name_key)
