-- Each new pickup at the tariff and container size in force when it was sent.
WITH updates AS (
    SELECT * FROM master_changes WHERE op = 'update'
),
sized AS (
    SELECT seq, sent_at, coalesce((
        SELECT [u.category_id] FROM updates u
        WHERE target = 'trash_cans' AND u.trash_can_id = p.trash_can_id AND u.sent_at <= p.sent_at
          AND list_contains(set_columns, 'category_id')
        ORDER BY u.sent_at DESC, u.seq DESC LIMIT 1
    ), [c.category_id])[1] AS category_id, coalesce((
        SELECT [u.value] FROM updates u
        WHERE target = 'trash_cans' AND u.trash_can_id = p.trash_can_id AND u.sent_at <= p.sent_at
          AND list_contains(set_columns, 'value')
        ORDER BY u.sent_at DESC, u.seq DESC LIMIT 1
    ), [c.value])[1] AS value
    FROM (SELECT DISTINCT * FROM pickup_feed WHERE op = 'insert') p
    JOIN trash_cans c USING (trash_can_id)
),
priced AS (
    SELECT seq, coalesce((
        SELECT [u.price] FROM updates u
        WHERE target = 'price_list' AND u.category_id = p.category_id AND u.sent_at <= p.sent_at
          AND list_contains(set_columns, 'price')
        ORDER BY u.sent_at DESC, u.seq DESC LIMIT 1
    ), [l.price])[1] AS price
    FROM sized p JOIN price_list l USING (category_id)
)
SELECT seq, category_id, value, price, round(price * value, 2)::DECIMAL(10, 2) AS total_amount
FROM sized LEFT JOIN priced USING (seq)
