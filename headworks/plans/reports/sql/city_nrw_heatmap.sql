-- Mean water loss for each city and month.
WITH supply AS (
    SELECT * REPLACE (CASE WHEN nrw_pct > 55 THEN 55 ELSE nrw_pct END AS nrw_pct)
    FROM (SELECT DISTINCT * FROM supply_records)
)
SELECT city_id, year(date)::INT AS year, month(date)::INT AS month, avg(s.nrw_pct) AS nrw_pct, city_name
FROM supply s LEFT JOIN cities USING (city_id)
GROUP BY ALL
