-- By how much an update would change each pickup's amount.
WITH tariffs AS (
    SELECT trash_can_id, price, value, round(price * value, 2)::DECIMAL(10, 2) AS charge
    FROM trash_cans LEFT JOIN price_list USING (category_id)
),
drifts AS (
    SELECT coming_out_id, (charge - total_amount)::DECIMAL(11, 2) AS drift,
           (drift * 100)::BIGINT AS cents, nullif((total_amount * 100)::BIGINT, 0) AS stored
    FROM coming_out LEFT JOIN tariffs USING (trash_can_id)
)
SELECT coming_out_id, drift,
       (sign(cents) * sign(stored) * ((20000 * abs(cents) + abs(stored)) // (2 * abs(stored)))
           * 0.0001)::DECIMAL(20, 4) AS drift_fraction
FROM drifts
