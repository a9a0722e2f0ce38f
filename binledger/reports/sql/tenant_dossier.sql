-- One complete record per tenant.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN users USING (trash_can_id)
),
reachable AS (
    SELECT DISTINCT company_id, contact_id
    FROM company_links JOIN companies USING (company_id) JOIN contacts USING (contact_id)
    WHERE link_type = 'contact'
),
premises AS (
    SELECT DISTINCT company_id, workshop_id
    FROM company_links JOIN companies USING (company_id) JOIN workshops USING (workshop_id)
    WHERE link_type = 'workshop'
),
producers AS (
    SELECT DISTINCT company_id, waste_id
    FROM company_links JOIN companies USING (company_id) JOIN type_of_waste USING (waste_id)
    WHERE link_type = 'waste'
)
SELECT company_id AS id, short_name, t.leader.full_name AS leader, t.lease.num AS contract,
       ARRAY(SELECT contact_id FROM reachable WHERE company_id = t.company_id ORDER BY 1)
           AS contact_ids,
       ARRAY(SELECT workshop_id FROM premises WHERE company_id = t.company_id ORDER BY 1)
           AS workshop_ids,
       ARRAY(SELECT waste_id FROM producers WHERE company_id = t.company_id ORDER BY 1)
           AS waste_ids,
       (SELECT count(*) FROM users u WHERE u.id = company_id) AS containers,
       (SELECT coalesce(sum(value), 0)::DECIMAL(20, 2) FROM users u WHERE u.id = company_id)
           AS capacity,
       (SELECT max(dump_date) FROM charges c WHERE c.id = company_id) AS last_pickup,
       (SELECT coalesce(sum(total_amount), 0)::DECIMAL(20, 2) FROM charges c
        WHERE c.id = company_id AND NOT is_paid) AS debt
FROM companies t
