-- How many container ids have each number of pickups.
WITH counts AS (
    SELECT trash_can_id, count(*) AS pickups FROM coming_out GROUP BY 1
)
SELECT pickups, count(trash_can_id) AS containers FROM counts GROUP BY 1
