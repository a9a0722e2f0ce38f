-- The debt that the pending deletes would erase.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN users USING (trash_can_id)
),
deletes AS (
    SELECT * FROM master_changes WHERE op = 'delete'
),
owed AS (
    SELECT id, total_amount,
           EXISTS (FROM deletes d WHERE target = 'companies' AND d.company_id = c.id) AS named,
           EXISTS (FROM deletes d WHERE target = 'trash_cans' AND d.trash_can_id = c.trash_can_id)
               AS emptied
    FROM charges c WHERE NOT is_paid
)
SELECT id, named AS company_deleted, count(*) FILTER (named OR emptied) AS lost_pickups,
       coalesce(sum(total_amount) FILTER (named OR emptied), 0)::DECIMAL(20, 2) AS lost_debt,
       coalesce(sum(total_amount) FILTER (NOT (named OR emptied)), 0)::DECIMAL(20, 2)
           AS remaining_debt
FROM owed GROUP BY id, named HAVING lost_pickups > 0
