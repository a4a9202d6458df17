-- The main fields of the archived demand documents.
WITH demand AS (
    SELECT * REPLACE (CASE WHEN lpcd_used > 250 THEN 250 ELSE lpcd_used END AS lpcd_used)
    FROM (SELECT DISTINCT * FROM daily_demand)
)
SELECT demand_id, d.ward_id, d.city_id, strftime(date, '%Y-%m-%d') AS date,
    if(c.city_id IS NULL, '', city_name) AS city_name,
    if(w.ward_id IS NULL, '', ward_type) AS ward_type,
    estimated_demand_mld, lpcd_used, pipe_age_years::DOUBLE AS pipe_age_years,
    if(r.rain_id IS NULL, 0, rainfall_mm) AS rainfall_mm
FROM demand d
LEFT JOIN cities c ON c.city_id = d.city_id
LEFT JOIN wards w ON w.ward_id = d.ward_id
LEFT JOIN infrastructure i ON i.ward_id = d.ward_id
LEFT JOIN rainfall_data r ON r.city_id = d.city_id AND r.year = d.year AND r.month = d.month
