-- Every ward's service, connections and water use.
WITH supply AS (
    SELECT * REPLACE (CASE WHEN nrw_pct > 55 THEN 55 ELSE nrw_pct END AS nrw_pct)
    FROM (SELECT DISTINCT * FROM supply_records)
),
demand AS (
    SELECT * REPLACE (CASE WHEN lpcd_used > 250 THEN 250 ELSE lpcd_used END AS lpcd_used)
    FROM (SELECT DISTINCT * FROM daily_demand)
),
service AS (
    SELECT ward_id, city_id, avg(supply_efficiency_pct) AS supply_efficiency_pct,
        avg(hours_of_supply) AS hours_of_supply, avg(nrw_pct) AS nrw_pct
    FROM supply
    GROUP BY ALL
),
water_use AS (SELECT ward_id, avg(lpcd_used) AS lpcd_used FROM demand GROUP BY ward_id)
SELECT s.*, ward_type, piped_connection_coverage_pct, metered_connections_pct,
    has_slum_pocket::INT AS has_slum_pocket,
    list_position(['Residential', 'Commercial', 'Industrial', 'Mixed', 'Slum/Informal'], ward_type) - 1
        AS ward_type_encoded,
    CASE WHEN w.ward_id IS NOT NULL THEN if(ward_type = 'Slum/Informal', 1, 0) END AS wt_slum_informal,
    city_name, zone, state, lpcd_used
FROM service s
LEFT JOIN wards w ON w.ward_id = s.ward_id
LEFT JOIN cities c ON c.city_id = s.city_id
LEFT JOIN water_use u ON u.ward_id = s.ward_id
