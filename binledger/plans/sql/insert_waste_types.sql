-- The accepted new entries of the waste catalogue.
WITH messages AS (
    SELECT DISTINCT * REPLACE (coalesce(set_columns, []) AS set_columns)
    FROM master_changes WHERE target = 'type_of_waste' AND op = 'insert'
),
sent AS (
    SELECT seq, seq + (SELECT coalesce(max(waste_id), 0) FROM type_of_waste) AS waste_id,
           if(list_contains(set_columns, 'name'), name, NULL) AS name,
           if(list_contains(set_columns, 'fkko_num'), fkko_num, NULL) AS fkko_num,
           if(list_contains(set_columns, 'hazard_class'), hazard_class, NULL) AS hazard_class,
           if(list_contains(set_columns, 'must_be_neutralized'),
              must_be_neutralized, NULL) AS must_be_neutralized,
           if(list_contains(set_columns, 'can_be_recycled'),
              can_be_recycled, NULL) AS can_be_recycled,
           if(list_contains(set_columns, 'can_be_recycled_with_profit'),
              can_be_recycled_with_profit, NULL) AS can_be_recycled_with_profit,
           if(list_contains(set_columns, 'can_be_buried'), can_be_buried, NULL) AS can_be_buried
    FROM messages
)
SELECT * REPLACE (coalesce(hazard_class, 4) AS hazard_class) FROM sent
WHERE (length(name) > 512 OR length(fkko_num) > 30) IS NOT TRUE
