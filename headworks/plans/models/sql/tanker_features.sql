-- The engineered features of every reading that has a demand estimate.
WITH supply AS (
    SELECT * REPLACE (CASE WHEN nrw_pct > 55 THEN 55 ELSE nrw_pct END AS nrw_pct)
    FROM (SELECT DISTINCT * FROM supply_records)
),
pairs AS (
    SELECT supply_id, d.demand_id, d.ward_id, d.city_id, d.date, supply_deficit_mld AS deficit,
        estimated_demand_mld AS demand, hours_of_supply, supply_efficiency_pct, nrw_pct, pipe_age_years,
        estimated_leakage_pct AS leakage, deficit / nullif(demand + 0.000001, 0) AS ratio,
        if(w.ward_id IS NULL, 0, has_slum_pocket::INT) AS slum,
        if(r.rain_id IS NULL, 0, is_drought_year::INT) AS drought
    FROM supply s
    JOIN (SELECT DISTINCT * FROM daily_demand) d ON d.demand_id = s.demand_id
    LEFT JOIN wards w ON w.ward_id = d.ward_id
    LEFT JOIN infrastructure i ON i.ward_id = d.ward_id
    LEFT JOIN rainfall_data r ON r.city_id = d.city_id AND r.year = d.year AND r.month = d.month
)
SELECT supply_id, demand_id, ward_id, city_id, date,
    CASE WHEN ratio < 0 THEN 0 WHEN ratio > 1 THEN 1 ELSE ratio END AS deficit_ratio,
    deficit * slum AS deficit_x_slum,
    pipe_age_years * leakage / 100 AS age_x_leakage,
    if(hours_of_supply < 4, 1, 0) AS low_hours_flag,
    if(supply_efficiency_pct < 60, 1, 0) AS chronic_deficit_flag,
    drought * deficit AS drought_x_deficit,
    nrw_pct * leakage / 100 AS nrw_x_leakage,
    coalesce(deficit - lag(deficit) OVER (PARTITION BY ward_id ORDER BY date, supply_id), 0) AS deficit_trend,
    demand / nullif(avg(demand) OVER (PARTITION BY city_id) + 0.000001, 0) AS demand_vs_city_avg
FROM pairs
