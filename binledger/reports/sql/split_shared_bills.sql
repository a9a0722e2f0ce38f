-- April 2025 bills in full, and with each shared pickup split to the cent.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN users USING (trash_can_id)
),
shares AS (
    SELECT id, (coalesce(total_amount, 0) * 100)::BIGINT AS cents,
           count(*) OVER (PARTITION BY coming_out_id) AS sharers,
           row_number() OVER (PARTITION BY coming_out_id ORDER BY id) AS place
    FROM charges WHERE month = DATE '2025-04-01'
)
SELECT id, sum(cents * 0.01)::DECIMAL(20, 2) AS full_bill,
       sum(sign(cents) * (abs(cents) // sharers + (place <= abs(cents) % sharers)::INT) * 0.01)
           ::DECIMAL(20, 2) AS split_bill
FROM shares GROUP BY id
