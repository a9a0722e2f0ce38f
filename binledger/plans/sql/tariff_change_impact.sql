-- Each tenant's debt as stored and at the changed prices.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN users USING (trash_can_id)
),
new_prices AS (
    SELECT category_id, category_name, coalesce((
        SELECT arg_max([m.price], seq) FROM master_changes m
        WHERE target = 'price_list' AND op = 'update' AND m.category_id = l.category_id
          AND list_contains(set_columns, 'price')
    ), [l.price])[1] AS price
    FROM price_list l
)
SELECT id, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS debt_before,
       coalesce(sum(round(price * value, 2)), 0)::DECIMAL(20, 2) AS debt_after,
       count(*) FILTER (total_amount IS DISTINCT FROM round(price * value, 2)) AS repriced
FROM charges LEFT JOIN new_prices USING (category_id) WHERE NOT is_paid GROUP BY id
