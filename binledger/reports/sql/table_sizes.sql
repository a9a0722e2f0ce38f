-- The number of rows in each of the thirteen tables.
SELECT 'companies' AS table_name, count(*) AS row_count FROM companies
UNION ALL SELECT 'leaders_of_companies', count(leader) FROM companies
UNION ALL SELECT 'lease_contract', count(lease) FROM companies
UNION ALL SELECT 'contacts', count(*) FROM contacts
UNION ALL SELECT 'workshops', count(*) FROM workshops
UNION ALL SELECT 'type_of_waste', count(*) FROM type_of_waste
UNION ALL SELECT 'price_list', count(*) FROM price_list
UNION ALL SELECT 'trash_cans', count(*) FROM trash_cans
UNION ALL SELECT 'trash_cans_companies', count(*) FROM trash_cans_companies
UNION ALL SELECT 'coming_out', count(*) FROM coming_out
UNION ALL SELECT 'workshops_companies', count(*) FROM company_links WHERE link_type = 'workshop'
UNION ALL SELECT 'waste_companies', count(*) FROM company_links WHERE link_type = 'waste'
UNION ALL SELECT 'contacts_companies', count(*) FROM company_links WHERE link_type = 'contact'
