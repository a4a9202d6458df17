-- The rows that each table of the star schema holds for each city.
WITH ward_rows AS (
    SELECT *, unnest(list_distinct(string_split(coalesce(affected_wards, ''), '|'))) AS item
    FROM (SELECT DISTINCT * FROM supply_disruptions)
),
loaded AS (
    SELECT 'dim_cities' AS table_name, city_id FROM cities
    UNION ALL SELECT 'dim_wards', city_id FROM wards
    UNION ALL SELECT 'dim_infrastructure', city_id FROM infrastructure
    UNION ALL SELECT 'dim_sources', city_id FROM water_sources
    UNION ALL SELECT 'dim_rainfall', city_id FROM rainfall_data
    UNION ALL SELECT 'dim_population', city_id FROM population_growth
    UNION ALL SELECT 'dim_tariff', city_id FROM water_tariff
    UNION ALL SELECT 'fact_demand', city_id FROM (SELECT DISTINCT * FROM daily_demand)
    UNION ALL SELECT 'fact_supply', city_id FROM (SELECT DISTINCT * FROM supply_records)
    UNION ALL SELECT 'fact_disruptions', city_id FROM ward_rows
)
SELECT table_name, city_id, count(*) AS row_count FROM loaded GROUP BY ALL
