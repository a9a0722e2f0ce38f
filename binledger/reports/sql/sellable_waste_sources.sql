-- Producers and April 2025 recyclable volume of each waste type that sells.
WITH users AS (
    SELECT DISTINCT company_id AS id, short_name, trash_can_id, category_id, value, workshop_id
    FROM trash_cans_companies JOIN companies USING (company_id) JOIN trash_cans USING (trash_can_id)
),
charges AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN users USING (trash_can_id)
),
producers AS (
    SELECT DISTINCT company_id, waste_id
    FROM company_links JOIN companies USING (company_id) JOIN type_of_waste USING (waste_id)
    WHERE link_type = 'waste'
),
collected AS (
    SELECT DISTINCT waste_id, coming_out_id, value FROM producers JOIN charges ON id = company_id
    WHERE month = DATE '2025-04-01' AND category_id IN (1, 2, 3, 4)
)
SELECT w.waste_id, name,
       (SELECT count(*) FROM producers p WHERE p.waste_id = w.waste_id) AS producers,
       count(coming_out_id) AS pickups, coalesce(sum(value), 0)::DECIMAL(20, 2) AS volume
FROM type_of_waste w LEFT JOIN collected USING (waste_id)
WHERE can_be_recycled_with_profit GROUP BY w.waste_id, name
