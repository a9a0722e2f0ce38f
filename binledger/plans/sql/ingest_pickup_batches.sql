-- Every insert with its status; one invalid insert rejects its batch.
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
inserted AS (
    SELECT seq, batch_id,
           seq + (SELECT coalesce(max(coming_out_id), 0) FROM coming_out) AS coming_out_id,
           new_date AS dump_date, trash_can_id, charge AS total_amount,
           if(is_paid IS NULL, false, new_paid) AS is_paid
    FROM messages JOIN tariffs USING (trash_can_id) WHERE valid AND op = 'insert'
),
statuses AS (
    SELECT seq, batch_id,
           CASE WHEN bool_and(valid) OVER (PARTITION BY batch_id) THEN 'inserted'
                WHEN valid THEN 'rolled_back' ELSE 'invalid' END AS status
    FROM messages WHERE op = 'insert'
)
SELECT s.*, i.* EXCLUDE (seq, batch_id)
FROM statuses s LEFT JOIN inserted i ON i.seq = s.seq AND status = 'inserted'
