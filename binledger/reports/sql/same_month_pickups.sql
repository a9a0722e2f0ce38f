-- The pickups of April of every year.
SELECT * FROM coming_out WHERE month(dump_date) = 4
