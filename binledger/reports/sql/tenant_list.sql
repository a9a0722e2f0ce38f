-- Every company as a counterparty.
SELECT company_id AS id, short_name AS name, control_method AS legal_form, inn AS tax_id,
       'tenant' AS role
FROM companies
