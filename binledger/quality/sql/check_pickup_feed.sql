-- Every fault of every pickup message.
WITH verdicts AS (
    SELECT DISTINCT seq,
        CASE WHEN dump_date <> 'NULL' AND NOT
            (length(dump_date) = 10
                AND try_cast(dump_date AS DATE)::TEXT IS NOT DISTINCT FROM dump_date)
            THEN 'bad_date' END AS dump_date,
        CASE WHEN is_paid NOT IN ('0', '1', 'NULL') THEN 'bad_bit' END AS is_paid,
        CASE WHEN NOT regexp_full_match(total_amount, 'NULL|-?[0-9]{1,8}(\.[0-9]{1,2})?')
            THEN 'bad_amount' END AS total_amount,
        CASE WHEN trash_can_id IS NULL THEN if(op = 'insert', 'missing', NULL)
             WHEN trash_can_id NOT IN (SELECT trash_can_id FROM trash_cans) THEN 'unknown'
        END AS trash_can_id,
        CASE WHEN op NOT IN ('update', 'delete') THEN NULL
             WHEN coming_out_id IS NULL THEN 'missing'
             WHEN coming_out_id NOT IN (SELECT coming_out_id FROM coming_out) THEN 'unknown'
        END AS coming_out_id
    FROM pickup_feed
)
SELECT * FROM verdicts
UNPIVOT (rule FOR column_name IN (dump_date, is_paid, total_amount, trash_can_id, coming_out_id))
