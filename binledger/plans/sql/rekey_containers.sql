-- The pickups of the renumbered containers.
WITH container_checked AS (
    SELECT DISTINCT seq, trash_can_id, new_trash_can_id,
           CASE WHEN NOT EXISTS (FROM trash_cans WHERE trash_can_id = m.trash_can_id)
                    THEN 'not_found'
                WHEN coalesce(new_trash_can_id, -1) < 0
                    OR new_trash_can_id IN (SELECT trash_can_id FROM trash_cans) THEN 'bad_id'
           END AS fault
    FROM master_changes m WHERE target = 'trash_cans' AND op = 'rekey'
),
container_rekeys AS (
    SELECT seq, trash_can_id, new_trash_can_id, coalesce(fault, if(
        seq = min(seq) OVER (PARTITION BY fault, trash_can_id)
            AND seq = min(seq) OVER (PARTITION BY fault, new_trash_can_id),
        'applied', 'conflict'
    )) AS status
    FROM container_checked
)
SELECT coming_out_id, r.trash_can_id AS old_trash_can_id, new_trash_can_id AS trash_can_id,
       total_amount
FROM coming_out JOIN container_rekeys r USING (trash_can_id) WHERE status = 'applied'
