-- The price list after its changes.
WITH new_prices AS (
    SELECT category_id, category_name, coalesce((
        SELECT arg_max([m.price], seq) FROM master_changes m
        WHERE target = 'price_list' AND op = 'update' AND m.category_id = l.category_id
          AND list_contains(set_columns, 'price')
    ), [l.price])[1] AS price
    FROM price_list l
)
SELECT * FROM new_prices
