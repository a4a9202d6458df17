-- Projected demand against the installed capacity of active sources.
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
),
capacity AS (
    SELECT city_id, sum(coalesce(installed_capacity_mld, 0)) AS total_active_capacity_mld
    FROM water_sources WHERE is_active GROUP BY city_id
)
SELECT city_id, city_name, year, demand_mld AS est_daily_water_demand_mld, total_active_capacity_mld,
    demand_mld - total_active_capacity_mld AS capacity_deficit_mld,
    coalesce(capacity_deficit_mld > 1e-9, false) AS exceeds_capacity
FROM projection LEFT JOIN capacity USING (city_id)
