WITH readings AS (
    SELECT DISTINCT supply_id, city_id, year(date)::INT AS year, if(nrw_pct > 55, 55, nrw_pct) AS nrw_pct
    FROM supply_records
),
yearly AS (
    SELECT city_id, year, avg(nrw_pct) AS nrw_pct FROM readings GROUP BY ALL
)
SELECT city_id, city_name, list(year ORDER BY year) AS years, list(yearly.nrw_pct ORDER BY year) AS nrw_pct_by_year
FROM (SELECT DISTINCT city_id FROM yearly)
CROSS JOIN (SELECT DISTINCT year FROM yearly)
LEFT JOIN yearly USING (city_id, year)
LEFT JOIN cities USING (city_id)
GROUP BY city_id, city_name
