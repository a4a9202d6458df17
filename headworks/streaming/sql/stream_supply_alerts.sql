-- One alert for each distinct reading with an efficiency below 50%.
WITH supply AS (
    SELECT * REPLACE (CASE WHEN nrw_pct > 55 THEN 55 ELSE nrw_pct END AS nrw_pct)
    FROM (SELECT DISTINCT * FROM supply_records)
),
alerts AS (
    SELECT *,
        CASE WHEN supply_deficit_mld = 0 THEN 0 WHEN supply_deficit_mld < 0.5 THEN 1
            WHEN supply_deficit_mld < 2 THEN 2 WHEN supply_deficit_mld >= 2 THEN 3 END AS severity
    FROM supply
    WHERE supply_efficiency_pct < 50
)
SELECT supply_id, a.ward_id, a.city_id, date, supply_efficiency_pct, hours_of_supply, city_name, ward_type,
    ['No Deficit', 'Low', 'Medium', 'High'][severity + 1] AS deficit_severity_label,
    a.nrw_pct - c.nrw_pct AS nrw_vs_benchmark
FROM alerts a LEFT JOIN cities c ON c.city_id = a.city_id LEFT JOIN wards w ON w.ward_id = a.ward_id
