-- Tenants ranked by their April 2025 bill, with the running share.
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
SELECT id, bill, row_number() OVER ranking AS num,
       (sum(bill) OVER ranking)::DECIMAL(20, 2) AS running_bill,
       (sum(bill) OVER ranking)::DOUBLE / nullif(sum(bill) OVER (), 0)::DOUBLE AS running_share
FROM bills WHERE month = DATE '2025-04-01'
WINDOW ranking AS (ORDER BY bill DESC, id)
