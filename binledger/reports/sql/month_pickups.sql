-- The pickups of April 2025.
SELECT * FROM coming_out WHERE dump_date BETWEEN DATE '2025-04-01' AND DATE '2025-04-30'
