-- The containers after applying their valid edits one at a time.
WITH RECURSIVE messages AS (
    SELECT DISTINCT * REPLACE (coalesce(set_columns, []) AS set_columns)
    FROM master_changes WHERE target = 'trash_cans' AND op = 'update'
),
valid AS (
    SELECT *, row_number() OVER (PARTITION BY trash_can_id ORDER BY seq) AS step FROM messages
    WHERE (
        list_contains(set_columns, 'category_id')
            AND NOT EXISTS (FROM price_list p WHERE p.category_id = messages.category_id)
        OR list_contains(set_columns, 'workshop_id')
            AND NOT EXISTS (FROM workshops p WHERE p.workshop_id = messages.workshop_id)
    ) IS NOT TRUE
),
states AS (
    SELECT 0::BIGINT AS step,
           trash_can_id, category_id, value, workshop_id, created_at, updated_at
    FROM trash_cans
    UNION ALL
    SELECT m.step, s.trash_can_id,
           if(list_contains(set_columns, 'category_id'), m.category_id, s.category_id),
           if(list_contains(set_columns, 'value'), m.value, s.value),
           if(list_contains(set_columns, 'workshop_id'), m.workshop_id, s.workshop_id),
           s.created_at,
           CASE WHEN list_contains(set_columns, 'updated_at') THEN m.updated_at
                WHEN list_contains(set_columns, 'category_id')
                    AND m.category_id IS DISTINCT FROM s.category_id THEN sent_at
                WHEN list_contains(set_columns, 'value')
                    AND m.value IS DISTINCT FROM s.value THEN sent_at
                WHEN list_contains(set_columns, 'workshop_id')
                    AND m.workshop_id IS DISTINCT FROM s.workshop_id THEN sent_at
                ELSE s.updated_at END
    FROM states s JOIN valid m ON m.trash_can_id = s.trash_can_id AND m.step = s.step + 1
)
SELECT * EXCLUDE (step) FROM states QUALIFY step = max(step) OVER (PARTITION BY trash_can_id)
