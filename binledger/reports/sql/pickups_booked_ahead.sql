-- The pickups dated after 2025-04-30.
SELECT coming_out_id, dump_date, DATE '2025-04-30' AS as_of, (dump_date - as_of)::INT AS days_ahead
FROM coming_out WHERE days_ahead > 0
