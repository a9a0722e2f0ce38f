-- The tenant register after applying its valid edits one at a time.
WITH RECURSIVE messages AS (
    SELECT DISTINCT * REPLACE (coalesce(set_columns, []) AS set_columns)
    FROM master_changes WHERE target = 'companies' AND op = 'update'
),
valid AS (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY seq) AS step FROM messages
    WHERE (
        list_contains(set_columns, 'control_method') AND length(control_method) > 255
        OR list_contains(set_columns, 'short_name') AND length(short_name) > 128
    ) IS NOT TRUE
),
states AS (
    SELECT 0::BIGINT AS step,
           company_id, control_method, short_name, is_subsidiary, created_at,
           updated_at
    FROM companies
    UNION ALL
    SELECT m.step, s.company_id,
           if(list_contains(set_columns, 'control_method'), m.control_method, s.control_method),
           if(list_contains(set_columns, 'short_name'), m.short_name, s.short_name),
           if(list_contains(set_columns, 'is_subsidiary'), m.is_subsidiary, s.is_subsidiary),
           s.created_at,
           CASE WHEN list_contains(set_columns, 'updated_at') THEN m.updated_at
                WHEN list_contains(set_columns, 'control_method')
                    AND m.control_method IS DISTINCT FROM s.control_method THEN sent_at
                WHEN list_contains(set_columns, 'short_name')
                    AND m.short_name IS DISTINCT FROM s.short_name THEN sent_at
                WHEN list_contains(set_columns, 'is_subsidiary')
                    AND m.is_subsidiary IS DISTINCT FROM s.is_subsidiary THEN sent_at
                ELSE s.updated_at END
    FROM states s JOIN valid m ON m.company_id = s.company_id AND m.step = s.step + 1
)
SELECT * EXCLUDE (step) FROM states QUALIFY step = max(step) OVER (PARTITION BY company_id)
