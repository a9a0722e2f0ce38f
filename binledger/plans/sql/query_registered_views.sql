-- Each April 2025 bill with the people to call about it.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN users USING (trash_can_id)
),
reachable AS (
    SELECT DISTINCT company_id, contact_id
    FROM company_links JOIN companies USING (company_id) JOIN contacts USING (contact_id)
    WHERE link_type = 'contact'
),
bills AS (
    SELECT id, short_name, sum(total_amount)::DECIMAL(20, 2) AS bill
    FROM charges WHERE month = DATE '2025-04-01' GROUP BY ALL
),
people AS (
    SELECT company_id AS id, contact_id, lease.num AS num, tel_num
    FROM reachable JOIN companies USING (company_id) JOIN contacts USING (contact_id)
    WHERE leader IS NOT NULL AND lease IS NOT NULL
)
SELECT id, short_name, bill, count(contact_id) AS recipients, min(num) AS contract,
       min(tel_num) AS contact_num
FROM bills LEFT JOIN people USING (id) GROUP BY ALL
