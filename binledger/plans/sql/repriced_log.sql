-- The pickup log at today's tariff.
WITH tariffs AS (
    SELECT trash_can_id, price, value, round(price * value, 2)::DECIMAL(10, 2) AS charge
    FROM trash_cans LEFT JOIN price_list USING (category_id)
)
SELECT coming_out_id, dump_date, trash_can_id, charge AS total_amount, is_paid
FROM coming_out LEFT JOIN tariffs USING (trash_can_id)
