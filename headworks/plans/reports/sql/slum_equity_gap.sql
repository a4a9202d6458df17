-- Supply efficiency of slum against residential wards, overall and by zone.
WITH units AS (
    SELECT ward_id, s.city_id, ward_type = 'Slum/Informal' AS is_slum, avg(supply_efficiency_pct) AS efficiency
    FROM (SELECT DISTINCT * FROM supply_records) s JOIN wards USING (ward_id)
    WHERE ward_type IN ('Slum/Informal', 'Residential') AND supply_efficiency_pct IS NOT NULL
    GROUP BY ALL
)
SELECT if(grouping(zone) = 1, 'all', 'zone:' || zone) AS scope,
    count(*) FILTER (is_slum) AS n_slum, count(*) FILTER (NOT is_slum) AS n_residential,
    avg(efficiency) FILTER (is_slum) AS slum_efficiency_pct,
    avg(efficiency) FILTER (NOT is_slum) AS residential_efficiency_pct,
    residential_efficiency_pct - slum_efficiency_pct AS gap
FROM units LEFT JOIN cities USING (city_id)
GROUP BY ROLLUP (zone)
HAVING grouping(zone) = 1 OR zone IS NOT NULL
