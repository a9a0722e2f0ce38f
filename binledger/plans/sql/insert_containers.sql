-- Every new container with its status and, if inserted, its stored values.
WITH messages AS (
    SELECT DISTINCT * REPLACE (coalesce(set_columns, []) AS set_columns)
    FROM master_changes WHERE target = 'trash_cans' AND op = 'insert'
),
sent AS (
    SELECT seq, trash_can_id,
           if(list_contains(set_columns, 'category_id'), category_id, NULL) AS category_id,
           if(list_contains(set_columns, 'value'), value, 0.75) AS value,
           if(list_contains(set_columns, 'workshop_id'), workshop_id, NULL) AS workshop_id,
           sent_at AS created_at, sent_at AS updated_at
    FROM messages
),
placed AS (
    SELECT * FROM sent
    SEMI JOIN price_list USING (category_id) SEMI JOIN workshops USING (workshop_id)
),
kept AS (
    SELECT * FROM placed ANTI JOIN trash_cans USING (trash_can_id)
    QUALIFY trash_can_id IS NULL
        OR trash_can_id >= 0 AND seq = min(seq) OVER (PARTITION BY trash_can_id)
),
taken AS (
    SELECT trash_can_id FROM trash_cans UNION ALL SELECT trash_can_id FROM kept
),
numbered AS (
    SELECT * REPLACE (coalesce(
        trash_can_id,
        (SELECT coalesce(max(trash_can_id), 0) FROM taken)
            + count(if(trash_can_id IS NULL, 1, NULL)) OVER (ORDER BY seq)
    ) AS trash_can_id)
    FROM kept
)
SELECT s.seq,
       CASE WHEN n.seq IS NOT NULL THEN 'inserted'
            WHEN s.seq IN (SELECT seq FROM placed) THEN 'bad_id' ELSE 'bad_reference' END AS status,
       n.* EXCLUDE (seq)
FROM sent s LEFT JOIN numbered n ON n.seq = s.seq
