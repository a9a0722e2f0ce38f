-- Each declared waste type with its hazard class, or the default one.
WITH producers AS (
    SELECT DISTINCT company_id, waste_id
    FROM company_links JOIN companies USING (company_id) JOIN type_of_waste USING (waste_id)
    WHERE link_type = 'waste'
)
SELECT company_id, waste_id, fkko_num, coalesce(hazard_class, 4) AS hazard_class
FROM producers JOIN type_of_waste USING (waste_id)
