-- Each tenant name's April 2025 bill as a share of the costs of April of every year.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN users USING (trash_can_id)
),
names AS (
    SELECT translate(lower(short_name), 'éё', 'eе') AS name_key, min(short_name) AS name,
           count(*) AS pickups, sum(total_amount)::DECIMAL(20, 2) AS amount
    FROM charges WHERE month = DATE '2025-04-01' GROUP BY 1
),
cents AS (
    SELECT name, (amount * 100)::HUGEINT AS own, (
        SELECT nullif((sum(total_amount) * 100)::HUGEINT, 0)
        FROM coming_out WHERE month(dump_date) = 4
    ) AS whole
    FROM names
),
shares AS (
    SELECT name,
           sign(own) * sign(whole) * ((200 * abs(own) + abs(whole)) // (2 * abs(whole))) AS pct
    FROM cents
)
SELECT name, (pct::BIGINT * 0.01)::DECIMAL(20, 2) AS part,
       if(pct >= 10, 'main', if(pct >= 5, 'important', 'side')) || ' waste generator' AS status
FROM shares ORDER BY part DESC NULLS LAST, name NULLS FIRST
