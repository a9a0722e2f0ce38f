-- Charges made before a tenant's lease or at a workshop that it does not occupy.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN users USING (trash_can_id)
),
occupants AS (
    SELECT DISTINCT company_id, workshop_id
    FROM company_links JOIN companies USING (company_id)
    WHERE link_type = 'workshop'
),
disputed AS (
    SELECT c.*, 'before_lease' AS reason FROM charges c JOIN companies ON company_id = id
    WHERE dump_date < lease.start_date
    UNION ALL
    SELECT c.*, 'foreign_workshop' FROM charges c
    ANTI JOIN occupants o ON company_id = id AND o.workshop_id = c.workshop_id
    WHERE c.workshop_id IS NOT NULL
)
SELECT id, reason, count(*) AS pickups, count(DISTINCT trash_can_id) AS containers,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS amount
FROM disputed GROUP BY ALL
