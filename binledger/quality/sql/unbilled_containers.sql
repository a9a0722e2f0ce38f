-- The emptied containers that serve no existing tenant.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
)
SELECT trash_can_id, c.workshop_id, count(*) AS pickups,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS amount, max(dump_date) AS last_date, (
           SELECT id FROM users u WHERE u.workshop_id = c.workshop_id
           GROUP BY id ORDER BY count(*) DESC, id LIMIT 1
       ) AS likely_tenant
FROM coming_out JOIN trash_cans c USING (trash_can_id) ANTI JOIN users USING (trash_can_id)
GROUP BY trash_can_id, c.workshop_id
