-- Yearly water loss against each city's benchmark.
WITH supply AS (
    SELECT * REPLACE (CASE WHEN nrw_pct > 55 THEN 55 ELSE nrw_pct END AS nrw_pct)
    FROM (SELECT DISTINCT * FROM supply_records)
)
SELECT city_id, year(date)::INT AS year, avg(s.nrw_pct) AS nrw_pct, avg(s.nrw_pct - c.nrw_pct) AS nrw_vs_benchmark,
    city_name, c.nrw_pct::DOUBLE AS city_nrw_benchmark
FROM supply s LEFT JOIN cities c USING (city_id)
GROUP BY ALL
