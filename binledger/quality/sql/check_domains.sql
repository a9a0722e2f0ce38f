-- Each value outside its declared type.
WITH faults (table_name, row_id, column_name, rule) AS (
    SELECT 'companies', company_id, 'short_name', 'too_long' FROM companies
    WHERE length(short_name) > 128
    UNION ALL SELECT 'companies', company_id, 'leader.job_title', 'too_long' FROM companies
    WHERE length(leader.job_title) > 128
    UNION ALL SELECT 'companies', company_id, 'control_method', 'too_long' FROM companies
    WHERE length(control_method) > 255
    UNION ALL SELECT 'companies', company_id, 'full_name', 'too_long' FROM companies
    WHERE length(full_name) > 255
    UNION ALL SELECT 'companies', company_id, 'leader.full_name', 'too_long' FROM companies
    WHERE length(leader.full_name) > 255
    UNION ALL SELECT 'companies', company_id, 'lease.num', 'too_long' FROM companies
    WHERE length(lease.num) > 255
    UNION ALL SELECT 'contacts', contact_id, 'email', 'too_long' FROM contacts
    WHERE length(email) > 128
    UNION ALL SELECT 'contacts', contact_id, 'full_name', 'too_long' FROM contacts
    WHERE length(full_name) > 255
    UNION ALL SELECT 'price_list', category_id, 'category_name', 'too_long' FROM price_list
    WHERE length(category_name) > 128
    UNION ALL SELECT 'company_links', company_id, 'position', 'too_long' FROM company_links
    WHERE length(position) > 128
    UNION ALL SELECT 'workshops', workshop_id, 'name', 'too_long' FROM workshops
    WHERE length(name) > 255
    UNION ALL SELECT 'type_of_waste', waste_id, 'name', 'too_long' FROM type_of_waste
    WHERE length(name) > 512
    UNION ALL SELECT 'type_of_waste', waste_id, 'fkko_num', 'too_long' FROM type_of_waste
    WHERE length(fkko_num) > 30
    UNION ALL SELECT 'companies', company_id, 'inn', 'negative' FROM companies
    WHERE inn < 0
    UNION ALL SELECT 'contacts', contact_id, 'tel_num', 'negative' FROM contacts
    WHERE tel_num < 0
    UNION ALL SELECT 'company_requests', seq, 'inn', 'negative' FROM company_requests
    WHERE inn < 0
    UNION ALL SELECT 'company_requests', seq, 'is_subsidiary', 'bad_bit' FROM company_requests
    WHERE is_subsidiary NOT IN (0, 1)
    UNION ALL SELECT 'company_requests', seq, 'start_date', 'bad_date' FROM company_requests
    WHERE NOT (length(start_date) = 10
                    AND try_cast(start_date AS DATE)::TEXT IS NOT DISTINCT FROM start_date)
)
SELECT * FROM faults
