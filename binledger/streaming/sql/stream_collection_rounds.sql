-- The reported pickups of each workshop, split at pauses of over 30 minutes.
WITH reported AS (
    SELECT workshop_id, sent_at, value,
           sent_at > lag(sent_at) OVER (PARTITION BY workshop_id ORDER BY sent_at)
               + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM pickup_feed WHERE op = 'insert')
    JOIN trash_cans USING (trash_can_id) WHERE workshop_id IS NOT NULL
),
visits AS (
    SELECT *,
           count(nullif(after_pause, false))
               OVER (PARTITION BY workshop_id ORDER BY sent_at) AS visit
    FROM reported
)
SELECT workshop_id, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS pickups,
       coalesce(sum(value), 0)::DECIMAL(20, 2) AS volume
FROM visits GROUP BY workshop_id, visit
