-- Whether each workshop, waste type and category named in a delete can go.
WITH requested AS (
    SELECT DISTINCT target,
           CASE target WHEN 'workshops' THEN workshop_id WHEN 'type_of_waste' THEN waste_id
                       WHEN 'price_list' THEN category_id END AS row_id
    FROM master_changes WHERE op = 'delete' AND row_id IS NOT NULL
),
stored (target, row_id, containers, links) AS (
    SELECT 'workshops', workshop_id,
           (SELECT count(*) FROM trash_cans WHERE workshop_id = w.workshop_id),
           (SELECT count(*) FROM company_links
            WHERE link_type = 'workshop' AND workshop_id = w.workshop_id)
    FROM workshops w
    UNION ALL
    SELECT 'type_of_waste', waste_id, 0,
           (SELECT count(*) FROM company_links WHERE link_type = 'waste' AND waste_id = w.waste_id)
    FROM type_of_waste w
    UNION ALL
    SELECT 'price_list', category_id,
           (SELECT count(*) FROM trash_cans WHERE category_id = p.category_id), 0
    FROM price_list p
)
SELECT target, row_id,
       CASE WHEN links IS NULL THEN 'not_found' WHEN containers + links > 0 THEN 'blocked'
            ELSE 'deleted' END AS status,
       coalesce(containers, 0) AS blocking_containers, coalesce(links, 0) AS blocking_links
FROM requested LEFT JOIN stored USING (target, row_id)
