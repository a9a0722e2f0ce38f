-- Pickups and their amount per year and month number.
SELECT year(dump_date)::INT AS year, month(dump_date)::INT AS month, count(*) AS pickups,
       sum(total_amount)::DECIMAL(20, 2) AS amount
FROM coming_out GROUP BY ALL
