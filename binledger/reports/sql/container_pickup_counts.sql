-- Pickups per container id.
SELECT trash_can_id, count(*) AS pickups FROM coming_out GROUP BY 1
