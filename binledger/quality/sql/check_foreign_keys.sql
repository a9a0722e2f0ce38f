-- Each id that names a parent row which does not exist.
WITH links AS (
    SELECT 'trash_cans_companies' AS table_name, company_id, 'trash_can_id' AS far_column,
           trash_can_id AS far_id
    FROM trash_cans_companies
    UNION ALL
    SELECT 'company_links', company_id,
           if(link_type IN ('workshop', 'waste', 'contact'), link_type || '_id', NULL),
           CASE link_type
               WHEN 'workshop' THEN workshop_id WHEN 'waste' THEN waste_id
               WHEN 'contact' THEN contact_id
           END
    FROM company_links
),
named AS (
    SELECT table_name, 'company_id' AS column_name, company_id AS row_id, far_id AS linked_id,
           company_id AS named_id
    FROM links
    UNION ALL
    SELECT table_name, far_column, company_id, far_id, far_id FROM links WHERE far_column NOTNULL
    UNION ALL SELECT 'trash_cans', 'category_id', trash_can_id, NULL, category_id FROM trash_cans
    UNION ALL SELECT 'trash_cans', 'workshop_id', trash_can_id, NULL, workshop_id FROM trash_cans
    UNION ALL SELECT 'coming_out', 'trash_can_id', coming_out_id, NULL, trash_can_id FROM coming_out
),
stored AS (
    SELECT 'company_id' AS column_name, company_id AS named_id FROM companies
    UNION ALL SELECT 'contact_id', contact_id FROM contacts
    UNION ALL SELECT 'workshop_id', workshop_id FROM workshops
    UNION ALL SELECT 'waste_id', waste_id FROM type_of_waste
    UNION ALL SELECT 'category_id', category_id FROM price_list
    UNION ALL SELECT 'trash_can_id', trash_can_id FROM trash_cans
)
SELECT table_name, column_name, row_id, linked_id, named_id AS missing_id
FROM named ANTI JOIN stored USING (column_name, named_id) WHERE named_id IS NOT NULL
