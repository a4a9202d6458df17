-- Monthly rainfall next to supply efficiency and deficit.
WITH rain AS (
    SELECT * REPLACE (is_drought_year::INT AS is_drought_year, is_flood_year::INT AS is_flood_year),
        make_date(year, month, 1) AS date,
        sum(rainfall_mm) OVER (months ROWS 2 PRECEDING) AS rain_3m_sum,
        sum(rainfall_mm) OVER (months ROWS 5 PRECEDING) AS rain_6m_sum,
        coalesce(lag(rainfall_mm) OVER months, 0) AS rain_lag_1m,
        (month BETWEEN 6 AND 9)::INT AS is_monsoon_month
    FROM rainfall_data
    WINDOW months AS (PARTITION BY city_id ORDER BY year, month)
),
monthly AS (
    SELECT city_id, year(date) AS year, month(date) AS month, avg(supply_efficiency_pct) AS efficiency,
        avg(supply_deficit_mld) AS deficit
    FROM (SELECT DISTINCT * FROM supply_records)
    GROUP BY ALL
)
SELECT rain_id, city_id, rain.year, rain.month, rainfall_mm, rainy_days, departure_from_normal_pct, is_drought_year,
    is_flood_year, rain_3m_sum, rain_6m_sum, rain_lag_1m, is_monsoon_month, efficiency AS supply_efficiency_pct,
    deficit AS supply_deficit_mld, city_name, climate_zone
FROM rain JOIN monthly USING (city_id, year, month) LEFT JOIN cities USING (city_id)
