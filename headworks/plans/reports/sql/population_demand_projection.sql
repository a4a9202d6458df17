-- Recorded population and demand, and their projection for 2025 to 2030.
WITH base AS (
    SELECT city_id,
        arg_max(population, year) FILTER (population IS NOT NULL) AS base_population,
        arg_max(annual_growth_rate_pct, year) FILTER (annual_growth_rate_pct IS NOT NULL) AS rate
    FROM population_growth
    GROUP BY city_id
),
projection AS (
    SELECT city_id, year::INT AS year, rate, city_name, state,
        coalesce(actual_lpcd, 135) AS lpcd,
        base_population * pow(1 + rate / 100, year - 2024) AS people,
        round_even(people * lpcd / 1000000, 2) AS demand_mld
    FROM (SELECT *, unnest(range(2025, 2031)) AS year FROM base)
    LEFT JOIN cities USING (city_id)
)
SELECT city_id, year, 'recorded' AS origin, population, annual_growth_rate_pct, est_daily_water_demand_mld,
    projected, actual_lpcd, city_name, state
FROM population_growth LEFT JOIN cities USING (city_id)
UNION ALL
SELECT city_id, year, 'projection', round_even(people, 0)::BIGINT, rate, demand_mld, true, lpcd, city_name, state
FROM projection
