-- Every version of each container's category, size and place.
WITH RECURSIVE messages AS (
    SELECT DISTINCT * REPLACE (coalesce(set_columns, []) AS set_columns)
    FROM master_changes WHERE target = 'trash_cans' AND op = 'update'
),
steps AS (
    SELECT *, row_number() OVER (PARTITION BY trash_can_id ORDER BY seq) AS step FROM messages
),
states AS (
    SELECT 0::BIGINT AS step, NULL::TIMESTAMP AS valid_from, trash_can_id,
           category_id, value, workshop_id
    FROM trash_cans
    UNION ALL
    SELECT m.step, sent_at, s.trash_can_id,
           if(list_contains(set_columns, 'category_id'), m.category_id, s.category_id),
           if(list_contains(set_columns, 'value'), m.value, s.value),
           if(list_contains(set_columns, 'workshop_id'), m.workshop_id, s.workshop_id)
    FROM states s JOIN steps m ON m.trash_can_id = s.trash_can_id AND m.step = s.step + 1
),
changed AS (
    SELECT * FROM states WINDOW life AS (PARTITION BY trash_can_id ORDER BY step)
    QUALIFY step = 0
        OR category_id IS DISTINCT FROM lag(category_id) OVER life
        OR value IS DISTINCT FROM lag(value) OVER life
        OR workshop_id IS DISTINCT FROM lag(workshop_id) OVER life
)
SELECT trash_can_id, row_number() OVER life AS version, category_id, value, workshop_id,
       valid_from, lead(valid_from) OVER life AS valid_to
FROM changed WINDOW life AS (PARTITION BY trash_can_id ORDER BY step)
