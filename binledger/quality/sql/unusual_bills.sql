-- Monthly bills over five median deviations from the tenant's median bill.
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
),
centred AS (
    SELECT id, month, bill, median(bill::DECIMAL(24, 4)) OVER (PARTITION BY id) AS typical
    FROM bills QUALIFY count(*) OVER (PARTITION BY id) >= 6
)
SELECT *, (median(abs(bill - typical)) OVER (PARTITION BY id))::DECIMAL(24, 4) AS spread
FROM centred QUALIFY spread > 0 AND abs(bill - typical) > 5 * spread
