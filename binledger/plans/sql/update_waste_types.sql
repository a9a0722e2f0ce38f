-- The waste catalogue after applying its valid edits one at a time.
WITH RECURSIVE messages AS (
    SELECT DISTINCT * REPLACE (coalesce(set_columns, []) AS set_columns)
    FROM master_changes WHERE target = 'type_of_waste' AND op = 'update'
),
valid AS (
    SELECT *, row_number() OVER (PARTITION BY waste_id ORDER BY seq) AS step FROM messages
    WHERE (
        list_contains(set_columns, 'name') AND length(name) > 512
        OR list_contains(set_columns, 'fkko_num') AND length(fkko_num) > 30
    ) IS NOT TRUE
),
states AS (
    SELECT 0::BIGINT AS step,
           waste_id, name, fkko_num, hazard_class, must_be_neutralized,
           can_be_recycled, can_be_recycled_with_profit, can_be_buried
    FROM type_of_waste
    UNION ALL
    SELECT m.step, s.waste_id,
           if(list_contains(set_columns, 'name'), m.name, s.name),
           if(list_contains(set_columns, 'fkko_num'), m.fkko_num, s.fkko_num),
           coalesce(if(list_contains(set_columns, 'hazard_class'), m.hazard_class, NULL),
                    s.hazard_class, 4),
           if(list_contains(set_columns, 'must_be_neutralized'),
              m.must_be_neutralized, s.must_be_neutralized),
           if(list_contains(set_columns, 'can_be_recycled'),
              m.can_be_recycled, s.can_be_recycled),
           if(list_contains(set_columns, 'can_be_recycled_with_profit'),
              m.can_be_recycled_with_profit, s.can_be_recycled_with_profit),
           if(list_contains(set_columns, 'can_be_buried'), m.can_be_buried, s.can_be_buried)
    FROM states s JOIN valid m ON m.waste_id = s.waste_id AND m.step = s.step + 1
)
SELECT * EXCLUDE (step) FROM states QUALIFY step = max(step) OVER (PARTITION BY waste_id)
