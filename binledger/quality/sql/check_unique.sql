-- Each unique value or linked pair that several rows hold.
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
counted AS (
    SELECT table_name, far_column AS column_name, company_id || ':' || far_id AS key_value,
           count(*) AS copies
    FROM links GROUP BY ALL
    UNION ALL SELECT 'companies', 'inn', inn::TEXT, count(*) FROM companies GROUP BY inn
    UNION ALL SELECT 'workshops', 'number', number::TEXT, count(*) FROM workshops GROUP BY number
    UNION ALL SELECT 'contacts', 'tel_num', tel_num::TEXT, count(*) FROM contacts GROUP BY tel_num
    UNION ALL
    SELECT 'contacts', 'email', min(email), count(*) FROM contacts
    GROUP BY translate(lower(email), 'éё', 'eе')
)
SELECT * FROM counted WHERE copies > 1 AND key_value IS NOT NULL
