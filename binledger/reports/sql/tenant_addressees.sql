-- The name to print on each tenant's bill.
SELECT company_id AS id, coalesce(short_name, full_name, 'Tenant ' || company_id) AS addressee
FROM companies
