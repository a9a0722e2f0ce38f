-- Weekly volume per workshop from the valid new pickups of the feed.
WITH messages AS (
    SELECT DISTINCT *, try_cast(dump_date AS DATE) AS new_date,
           CASE is_paid WHEN '0' THEN false WHEN '1' THEN true END AS new_paid,
           (coalesce(dump_date, 'NULL') = 'NULL'
                OR length(dump_date) = 10 AND new_date::TEXT IS NOT DISTINCT FROM dump_date)
           AND coalesce(is_paid, '0') IN ('0', '1', 'NULL')
           AND if(trash_can_id IS NULL, op <> 'insert',
                  trash_can_id IN (SELECT trash_can_id FROM trash_cans)) AS valid
    FROM pickup_feed
)
SELECT workshop_id, date_trunc('week', new_date)::DATE AS week_start, count(*) AS pickups,
       coalesce(sum(value), 0)::DECIMAL(20, 2) AS volume,
       coalesce(sum(value) FILTER (category_id IN (1, 2, 3, 4)), 0)::DECIMAL(20, 2)
           AS recyclable_volume
FROM messages JOIN trash_cans USING (trash_can_id)
WHERE valid AND op = 'insert' AND new_date IS NOT NULL AND workshop_id IS NOT NULL GROUP BY ALL
