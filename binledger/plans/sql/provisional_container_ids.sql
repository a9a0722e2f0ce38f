-- The id that each new container would get if all were accepted.
WITH messages AS (
    SELECT DISTINCT * REPLACE (coalesce(set_columns, []) AS set_columns)
    FROM master_changes WHERE target = 'trash_cans' AND op = 'insert'
),
taken AS (
    SELECT trash_can_id FROM trash_cans UNION ALL SELECT trash_can_id FROM messages
)
SELECT seq, coalesce(
    trash_can_id,
    (SELECT coalesce(max(trash_can_id), 0) FROM taken)
        + count(if(trash_can_id IS NULL, 1, NULL)) OVER (ORDER BY seq)
) AS trash_can_id
FROM messages
