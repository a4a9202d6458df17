-- Every city-month with its rolling sums, last month's rain and a monsoon flag.
WITH rain AS (
    SELECT * REPLACE (is_drought_year::INT AS is_drought_year, is_flood_year::INT AS is_flood_year),
        make_date(year, month, 1) AS date,
        sum(rainfall_mm) OVER (months ROWS 2 PRECEDING) AS rain_3m_sum,
        sum(rainfall_mm) OVER (months ROWS 5 PRECEDING) AS rain_6m_sum,
        coalesce(lag(rainfall_mm) OVER months, 0) AS rain_lag_1m,
        (month BETWEEN 6 AND 9)::INT AS is_monsoon_month
    FROM rainfall_data
    WINDOW months AS (PARTITION BY city_id ORDER BY year, month)
)
SELECT * FROM rain
