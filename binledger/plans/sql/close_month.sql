-- The April 2025 statements after every valid message of the feed.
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
),
merged AS (
    SELECT * FROM (
        SELECT * FROM coming_out ANTI JOIN updated USING (coming_out_id)
        UNION ALL SELECT * EXCLUDE (old_amount, updates) FROM updated
    ) ANTI JOIN (FROM messages WHERE valid AND op = 'delete') USING (coming_out_id)
    UNION ALL SELECT * EXCLUDE (seq, batch_id) FROM inserted
),
users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT id, total_amount, if(NOT is_paid, total_amount, NULL) AS due,
           dump_date >= DATE '2025-04-01' AS is_current
    FROM merged JOIN users USING (trash_can_id) WHERE dump_date <= DATE '2025-04-30'
)
SELECT id, coalesce(sum(total_amount) FILTER (is_current), 0)::DECIMAL(20, 2) AS bill,
       coalesce(sum(due) FILTER (is_current), 0)::DECIMAL(20, 2) AS unpaid,
       coalesce(sum(due) FILTER (NOT is_current), 0)::DECIMAL(20, 2) AS earlier_debt
FROM charges GROUP BY id HAVING bool_or(is_current)
