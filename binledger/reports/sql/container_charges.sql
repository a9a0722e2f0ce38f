-- Today's charge per container, before and after rounding.
WITH tariffs AS (
    SELECT trash_can_id, price, value, round(price * value, 2)::DECIMAL(10, 2) AS charge
    FROM trash_cans LEFT JOIN price_list USING (category_id)
)
SELECT trash_can_id, (price * value)::DECIMAL(13, 4) AS unrounded, charge FROM tariffs
