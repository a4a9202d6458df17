-- Every distinct estimate with its calendar, history, city, ward, pipes and weather.
WITH demand AS (
    SELECT * REPLACE (CASE WHEN lpcd_used > 250 THEN 250 ELSE lpcd_used END AS lpcd_used)
    FROM (SELECT DISTINCT * FROM daily_demand)
),
rain AS (
    SELECT * REPLACE (is_drought_year::INT AS is_drought_year, is_flood_year::INT AS is_flood_year),
        make_date(year, month, 1) AS date,
        sum(rainfall_mm) OVER (months ROWS 2 PRECEDING) AS rain_3m_sum,
        sum(rainfall_mm) OVER (months ROWS 5 PRECEDING) AS rain_6m_sum,
        coalesce(lag(rainfall_mm) OVER months, 0) AS rain_lag_1m,
        (month BETWEEN 6 AND 9)::INT AS is_monsoon_month
    FROM rainfall_data
    WINDOW months AS (PARTITION BY city_id ORDER BY year, month)
),
history AS (
    SELECT *,
        avg(estimated_demand_mld) OVER (weeks ROWS 3 PRECEDING) AS mean_4,
        avg(estimated_demand_mld) OVER (weeks ROWS 11 PRECEDING) AS mean_12,
        stddev_samp(estimated_demand_mld) OVER (weeks ROWS 3 PRECEDING) AS deviation_4,
        lag(estimated_demand_mld, 1) OVER weeks AS lag_1,
        lag(estimated_demand_mld, 2) OVER weeks AS lag_2,
        lag(estimated_demand_mld, 4) OVER weeks AS lag_4
    FROM demand
    WINDOW weeks AS (PARTITION BY ward_id ORDER BY date, demand_id)
)
SELECT demand_id, d.ward_id, d.city_id, d.date, d.year, d.month, d.month_name, day_of_week,
    is_weekend::INT AS is_weekend, estimated_demand_mld, lpcd_used, seasonal_factor,
    covid_adjustment::INT AS covid_adjustment,
    d.month % 12 // 3 + 1 AS season,
    ['Winter', 'Summer', 'Monsoon', 'Post-Monsoon'][season] AS season_name,
    quarter(d.date)::INT AS quarter,
    weekofyear(d.date)::INT AS week_of_year,
    (d.date - (SELECT min(date) FROM daily_demand))::INT AS days_from_start,
    (d.month IN (1, 3, 6, 7, 10, 11))::INT AS is_festival_month,
    coalesce(lag_1, mean_4) AS demand_lag_1w,
    coalesce(lag_2, mean_4) AS demand_lag_2w,
    coalesce(lag_4, mean_4) AS demand_lag_4w,
    mean_4 AS demand_roll_4w_avg,
    mean_12 AS demand_roll_12w_avg,
    coalesce(deviation_4, 0) AS demand_roll_4w_std,
    if(c.city_id IS NULL, '', c.city_name) AS city_name,
    if(c.city_id IS NULL, '', c.state) AS state,
    c.actual_lpcd::DOUBLE AS city_actual_lpcd,
    c.nrw_pct::DOUBLE AS city_nrw_pct,
    c.avg_hours_supply_per_day::DOUBLE AS city_avg_hours_supply,
    c.metering_pct::DOUBLE AS city_metering_pct,
    if(w.ward_id IS NULL, '', w.ward_type) AS ward_type,
    if(w.ward_id IS NULL, -1,
        list_position(['Residential', 'Commercial', 'Industrial', 'Mixed', 'Slum/Informal'], ward_type) - 1
    ) AS ward_type_encoded,
    w.population_2019::DOUBLE AS ward_population,
    w.piped_connection_coverage_pct AS ward_coverage_pct,
    w.metered_connections_pct AS ward_metering_pct,
    if(w.ward_id IS NULL, 0, w.has_slum_pocket::INT) AS ward_has_slum,
    i.pipe_age_years::DOUBLE AS pipe_age_years,
    (list_position(['Poor', 'Fair', 'Good'], i.pipeline_condition) - 1)::DOUBLE AS pipe_condition_encoded,
    i.estimated_leakage_pct AS leakage_pct,
    i.storage_tank_capacity_kl::DOUBLE AS storage_capacity_kl,
    if(i.ward_id IS NULL, 0, i.has_scada_monitoring::INT) AS has_scada,
    if(r.rain_id IS NULL, 0, r.rainfall_mm) AS rainfall_mm,
    if(r.rain_id IS NULL, 0, r.rainy_days)::DOUBLE AS rainy_days,
    if(r.rain_id IS NULL, 0, r.rain_3m_sum) AS rain_3m_sum,
    if(r.rain_id IS NULL, 0, r.rain_lag_1m) AS rain_lag_1m,
    if(r.rain_id IS NULL, 0, r.is_drought_year) AS is_drought_year,
    if(r.rain_id IS NULL, 0, r.is_flood_year) AS is_flood_year,
    if(r.rain_id IS NULL, 0, r.is_monsoon_month) AS is_monsoon_month,
    (season = 2)::INT AS deficit_expected
FROM history d
LEFT JOIN cities c ON c.city_id = d.city_id
LEFT JOIN wards w ON w.ward_id = d.ward_id
LEFT JOIN infrastructure i ON i.ward_id = d.ward_id
LEFT JOIN rain r ON r.city_id = d.city_id AND r.year = d.year AND r.month = d.month
