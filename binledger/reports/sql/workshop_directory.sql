-- Which tenant occupies which workshop.
WITH occupants AS (
    SELECT DISTINCT company_id, workshop_id
    FROM company_links JOIN companies USING (company_id)
    WHERE link_type = 'workshop'
)
SELECT short_name, number, name
FROM occupants JOIN companies USING (company_id) JOIN workshops USING (workshop_id)
ORDER BY translate(lower(short_name), 'éё', 'eе') NULLS FIRST, number NULLS FIRST,
         company_id, workshop_id
