-- Every monthly bill against the month and the year before, with the debt so far.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN users USING (trash_can_id)
),
bills AS (
    SELECT id, month, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS bill,
           coalesce(sum(total_amount) FILTER (NOT is_paid), 0) AS debt
    FROM charges WHERE month IS NOT NULL GROUP BY ALL
)
SELECT b.id, b.month, b.bill, (b.bill - coalesce(m.bill, 0))::DECIMAL(21, 2) AS difference,
       y.bill AS year_ago,
       (sum(b.debt) OVER (PARTITION BY b.id ORDER BY b.month))::DECIMAL(20, 2) AS running_debt
FROM bills b
LEFT JOIN bills m ON m.id = b.id AND m.month = b.month - INTERVAL 1 MONTH
LEFT JOIN bills y ON y.id = b.id AND y.month = b.month - INTERVAL 12 MONTH
