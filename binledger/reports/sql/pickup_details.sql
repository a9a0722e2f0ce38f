-- Pickups with their category and workshop.
WITH emptied AS (
    SELECT *, date_trunc('month', dump_date)::DATE AS month
    FROM coming_out JOIN trash_cans USING (trash_can_id)
)
SELECT coming_out_id, dump_date, category_name, value, number AS workshop_number, total_amount
FROM emptied JOIN price_list USING (category_id) JOIN workshops USING (workshop_id)
