-- Every new container with the defaults for what it does not send.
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
)
SELECT * FROM sent
