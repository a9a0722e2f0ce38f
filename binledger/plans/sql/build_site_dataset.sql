-- How many rows of each table are loaded, and how many refused for each reason.
WITH checked_companies AS (
    SELECT *,
        CASE WHEN coalesce(company_id, -1) < 0
                OR inn < 0
                OR length(control_method) > 255
                OR length(full_name) > 255
                OR length(short_name) > 128 THEN 'invalid'
        END AS fault
    FROM companies
),
judged_companies AS (
    SELECT *, coalesce(fault, if(
        inn NOTNULL AND company_id > min(company_id) OVER (PARTITION BY fault, inn),
        'duplicate', 'loaded'
    )) AS fate
    FROM checked_companies
),
checked_contacts AS (
    SELECT *,
        CASE WHEN coalesce(contact_id, -1) < 0
                OR tel_num < 0
                OR length(full_name) > 255
                OR length(email) > 128 THEN 'invalid'
        END AS fault
    FROM contacts
),
judged_contacts AS (
    SELECT *, coalesce(fault, if(
        tel_num NOTNULL AND contact_id > min(contact_id) OVER (PARTITION BY fault, tel_num)
            OR email NOTNULL AND contact_id > min(contact_id)
                OVER (PARTITION BY fault, translate(lower(email), 'éё', 'eе')),
        'duplicate', 'loaded'
    )) AS fate
    FROM checked_contacts
),
checked_workshops AS (
    SELECT *,
        CASE WHEN coalesce(workshop_id, -1) < 0
                OR length(name) > 255 THEN 'invalid'
        END AS fault
    FROM workshops
),
judged_workshops AS (
    SELECT *, coalesce(fault, if(
        number NOTNULL AND workshop_id > min(workshop_id) OVER (PARTITION BY fault, number),
        'duplicate', 'loaded'
    )) AS fate
    FROM checked_workshops
),
judged_type_of_waste AS (
    SELECT *,
        CASE WHEN coalesce(waste_id, -1) < 0
                OR length(name) > 512
                OR length(fkko_num) > 30 THEN 'invalid'
             ELSE 'loaded' END AS fate
    FROM type_of_waste
),
judged_price_list AS (
    SELECT *,
        CASE WHEN coalesce(category_id, -1) < 0
                OR length(category_name) > 128 THEN 'invalid'
             ELSE 'loaded' END AS fate
    FROM price_list
),
judged_leaders_of_companies AS (
    SELECT *,
        CASE WHEN coalesce(company_id, -1) < 0
                OR length(job_title) > 128
                OR length(full_name) > 255 THEN 'invalid'
             WHEN company_id NOT IN (
                SELECT company_id FROM judged_companies WHERE fate = 'loaded'
             ) THEN 'orphaned'
             ELSE 'loaded' END AS fate
    FROM (SELECT company_id, leader.* FROM companies WHERE leader NOTNULL)
),
judged_lease_contract AS (
    SELECT *,
        CASE WHEN coalesce(company_id, -1) < 0
                OR length(num) > 255 THEN 'invalid'
             WHEN company_id NOT IN (
                SELECT company_id FROM judged_companies WHERE fate = 'loaded'
             ) THEN 'orphaned'
             ELSE 'loaded' END AS fate
    FROM (SELECT company_id, lease.* FROM companies WHERE lease NOTNULL)
),
judged_trash_cans AS (
    SELECT *,
        CASE WHEN coalesce(trash_can_id, -1) < 0
                OR coalesce(category_id, -1) < 0
                OR coalesce(workshop_id, -1) < 0 THEN 'invalid'
             WHEN category_id NOT IN (
                SELECT category_id FROM judged_price_list WHERE fate = 'loaded'
             ) THEN 'orphaned'
             WHEN workshop_id NOT IN (
                SELECT workshop_id FROM judged_workshops WHERE fate = 'loaded'
             ) THEN 'orphaned'
             ELSE 'loaded' END AS fate
    FROM trash_cans
),
checked_workshops_companies AS (
    SELECT *,
        CASE WHEN coalesce(company_id, -1) < 0
                OR coalesce(workshop_id, -1) < 0 THEN 'invalid'
             WHEN company_id NOT IN (
                SELECT company_id FROM judged_companies WHERE fate = 'loaded'
             ) THEN 'orphaned'
             WHEN workshop_id NOT IN (
                SELECT workshop_id FROM judged_workshops WHERE fate = 'loaded'
             ) THEN 'orphaned'
        END AS fault
    FROM company_links WHERE link_type = 'workshop'
),
judged_workshops_companies AS (
    SELECT *, coalesce(fault, if(
        row_number() OVER (PARTITION BY fault, company_id, workshop_id) > 1,
        'duplicate', 'loaded'
    )) AS fate
    FROM checked_workshops_companies
),
checked_waste_companies AS (
    SELECT *,
        CASE WHEN coalesce(company_id, -1) < 0
                OR coalesce(waste_id, -1) < 0 THEN 'invalid'
             WHEN company_id NOT IN (
                SELECT company_id FROM judged_companies WHERE fate = 'loaded'
             ) THEN 'orphaned'
             WHEN waste_id NOT IN (
                SELECT waste_id FROM judged_type_of_waste WHERE fate = 'loaded'
             ) THEN 'orphaned'
        END AS fault
    FROM company_links WHERE link_type = 'waste'
),
judged_waste_companies AS (
    SELECT *, coalesce(fault, if(
        row_number() OVER (PARTITION BY fault, company_id, waste_id) > 1,
        'duplicate', 'loaded'
    )) AS fate
    FROM checked_waste_companies
),
checked_contacts_companies AS (
    SELECT *,
        CASE WHEN coalesce(company_id, -1) < 0
                OR coalesce(contact_id, -1) < 0
                OR length(position) > 128 THEN 'invalid'
             WHEN company_id NOT IN (
                SELECT company_id FROM judged_companies WHERE fate = 'loaded'
             ) THEN 'orphaned'
             WHEN contact_id NOT IN (
                SELECT contact_id FROM judged_contacts WHERE fate = 'loaded'
             ) THEN 'orphaned'
        END AS fault
    FROM company_links WHERE link_type = 'contact'
),
judged_contacts_companies AS (
    SELECT *, coalesce(fault, if(
        row_number() OVER (PARTITION BY fault, company_id, contact_id) > 1,
        'duplicate', 'loaded'
    )) AS fate
    FROM checked_contacts_companies
),
checked_trash_cans_companies AS (
    SELECT *,
        CASE WHEN coalesce(company_id, -1) < 0
                OR coalesce(trash_can_id, -1) < 0 THEN 'invalid'
             WHEN company_id NOT IN (
                SELECT company_id FROM judged_companies WHERE fate = 'loaded'
             ) THEN 'orphaned'
             WHEN trash_can_id NOT IN (
                SELECT trash_can_id FROM judged_trash_cans WHERE fate = 'loaded'
             ) THEN 'orphaned'
        END AS fault
    FROM trash_cans_companies
),
judged_trash_cans_companies AS (
    SELECT *, coalesce(fault, if(
        row_number() OVER (PARTITION BY fault, company_id, trash_can_id) > 1,
        'duplicate', 'loaded'
    )) AS fate
    FROM checked_trash_cans_companies
),
tariffs AS (
    SELECT trash_can_id, price, value, round(price * value, 2)::DECIMAL(10, 2) AS charge
    FROM trash_cans LEFT JOIN price_list USING (category_id)
),
judged_coming_out AS (
    SELECT *,
        CASE WHEN coalesce(coming_out_id, -1) < 0
                OR coalesce(trash_can_id, -1) < 0 THEN 'invalid'
             WHEN trash_can_id NOT IN (
                SELECT trash_can_id FROM judged_trash_cans WHERE fate = 'loaded'
             ) THEN 'orphaned'
             ELSE 'loaded' END AS fate
    FROM coming_out LEFT JOIN tariffs USING (trash_can_id)
),
fates (table_name, counts, amount) AS (
    SELECT 'coming_out', histogram(fate), sum(charge) FILTER (fate = 'loaded')
    FROM judged_coming_out
    UNION ALL SELECT 'companies', histogram(fate), NULL FROM judged_companies
    UNION ALL SELECT 'contacts', histogram(fate), NULL FROM judged_contacts
    UNION ALL SELECT 'workshops', histogram(fate), NULL FROM judged_workshops
    UNION ALL SELECT 'type_of_waste', histogram(fate), NULL FROM judged_type_of_waste
    UNION ALL SELECT 'price_list', histogram(fate), NULL FROM judged_price_list
    UNION ALL SELECT 'leaders_of_companies', histogram(fate), NULL FROM judged_leaders_of_companies
    UNION ALL SELECT 'lease_contract', histogram(fate), NULL FROM judged_lease_contract
    UNION ALL SELECT 'trash_cans', histogram(fate), NULL FROM judged_trash_cans
    UNION ALL SELECT 'workshops_companies', histogram(fate), NULL FROM judged_workshops_companies
    UNION ALL SELECT 'waste_companies', histogram(fate), NULL FROM judged_waste_companies
    UNION ALL SELECT 'contacts_companies', histogram(fate), NULL FROM judged_contacts_companies
    UNION ALL SELECT 'trash_cans_companies', histogram(fate), NULL FROM judged_trash_cans_companies
)
SELECT table_name, coalesce(list_sum(map_values(counts)), 0)::BIGINT AS rows_read,
       coalesce(counts['invalid'], 0)::BIGINT AS invalid,
       coalesce(counts['orphaned'], 0)::BIGINT AS orphaned,
       coalesce(counts['duplicate'], 0)::BIGINT AS duplicate,
       coalesce(counts['loaded'], 0)::BIGINT AS loaded,
       amount::DECIMAL(20, 2) AS amount
FROM fates
