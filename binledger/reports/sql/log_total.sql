-- The sum of all stored amounts.
SELECT sum(total_amount)::DECIMAL(20, 2) AS amount FROM coming_out
