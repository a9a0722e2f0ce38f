-- The hazards and disposal duties that each workshop's tenants bring.
WITH occupants AS (
    SELECT DISTINCT company_id, workshop_id
    FROM company_links JOIN companies USING (company_id)
    WHERE link_type = 'workshop'
),
producers AS (
    SELECT DISTINCT company_id, waste_id
    FROM company_links JOIN companies USING (company_id) JOIN type_of_waste USING (waste_id)
    WHERE link_type = 'waste'
)
SELECT workshop_id, count(DISTINCT company_id) AS tenants, count(DISTINCT waste_id) AS waste_types,
       min(coalesce(hazard_class, 4)) FILTER (waste_id IS NOT NULL) AS worst_class,
       count(DISTINCT waste_id) FILTER (must_be_neutralized) AS to_neutralize,
       count(DISTINCT waste_id) FILTER (NOT can_be_buried) AS not_buriable
FROM workshops
LEFT JOIN occupants USING (workshop_id)
LEFT JOIN producers USING (company_id)
LEFT JOIN type_of_waste USING (waste_id)
GROUP BY workshop_id
