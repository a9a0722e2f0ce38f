-- Today's price for each pickup stored without an amount.
SELECT coming_out_id, round(price * value, 2)::DECIMAL(10, 2) AS total_amount,
       CASE WHEN c.trash_can_id IS NULL THEN 'no_container'
            WHEN l.category_id IS NULL THEN 'no_category'
            WHEN price IS NULL THEN 'no_price'
            WHEN value IS NULL THEN 'no_volume'
            ELSE 'priced' END AS outcome
FROM coming_out p
LEFT JOIN trash_cans c ON c.trash_can_id = p.trash_can_id
LEFT JOIN price_list l ON l.category_id = c.category_id
WHERE p.total_amount IS NULL
