WITH t AS (
  SELECT sum(units_produced)::DECIMAL(24,3) AS total_units_produced,
         sum(units_scrapped)::DECIMAL(24,3) AS total_units_scrapped
  FROM production_logs
)
SELECT total_units_produced, total_units_scrapped,
       (CASE WHEN ((total_units_produced + total_units_scrapped) * 1000)::HUGEINT = 0 THEN NULL ELSE (sign(((total_units_scrapped) * 1000)::HUGEINT) * sign(((total_units_produced + total_units_scrapped) * 1000)::HUGEINT) * ((20000 * abs(((total_units_scrapped) * 1000)::HUGEINT) + abs(((total_units_produced + total_units_scrapped) * 1000)::HUGEINT)) // (2 * abs(((total_units_produced + total_units_scrapped) * 1000)::HUGEINT))))::DECIMAL(18,0) * 0.01 END)::DECIMAL(18,2) AS scrap_rate_percentage,
       (CASE WHEN ((total_units_produced + total_units_scrapped) * 1000)::HUGEINT = 0 THEN NULL ELSE (sign(((total_units_produced) * 1000)::HUGEINT) * sign(((total_units_produced + total_units_scrapped) * 1000)::HUGEINT) * ((20000 * abs(((total_units_produced) * 1000)::HUGEINT) + abs(((total_units_produced + total_units_scrapped) * 1000)::HUGEINT)) // (2 * abs(((total_units_produced + total_units_scrapped) * 1000)::HUGEINT))))::DECIMAL(18,0) * 0.01 END)::DECIMAL(18,2) AS yield_percentage
FROM t
