-- The pickups known to be unpaid.
SELECT * FROM coming_out WHERE NOT is_paid
