-- The pickups that valid updates touch, repriced.
WITH tariffs AS (
    SELECT trash_can_id, price, value, round(price * value, 2)::DECIMAL(10, 2) AS charge
    FROM trash_cans LEFT JOIN price_list USING (category_id)
),
messages AS (
    SELECT DISTINCT *, try_cast(dump_date AS DATE) AS new_date,
           CASE is_paid WHEN '0' THEN false WHEN '1' THEN true END AS new_paid,
           (coalesce(dump_date, 'NULL') = 'NULL'
                OR length(dump_date) = 10 AND new_date::TEXT IS NOT DISTINCT FROM dump_date)
           AND coalesce(is_paid, '0') IN ('0', '1', 'NULL')
           AND if(trash_can_id IS NULL, op <> 'insert',
                  trash_can_id IN (SELECT trash_can_id FROM trash_cans)) AS valid
    FROM pickup_feed
),
edited AS (
    SELECT coming_out_id, c.total_amount AS old_amount, count(*) AS updates,
           coalesce(arg_max([new_date], seq) FILTER (m.dump_date NOTNULL), [c.dump_date])[1]
               AS dump_date,
           coalesce(arg_max(m.trash_can_id, seq), c.trash_can_id) AS trash_can_id,
           coalesce(arg_max([new_paid], seq) FILTER (m.is_paid NOTNULL), [c.is_paid])[1] AS is_paid
    FROM coming_out c JOIN messages m USING (coming_out_id) WHERE valid AND op = 'update'
    GROUP BY coming_out_id, c.dump_date, c.trash_can_id, c.total_amount, c.is_paid
),
updated AS (
    SELECT coming_out_id, dump_date, trash_can_id, charge AS total_amount, is_paid,
           old_amount, updates
    FROM edited LEFT JOIN tariffs USING (trash_can_id)
)
SELECT * FROM updated
