-- Raw rows that repeat a primary key or point to a row that does not exist.
WITH primary_keys AS (
    SELECT 'cities' AS table_name, city_id AS id FROM cities
    UNION ALL SELECT 'wards', ward_id FROM wards
    UNION ALL SELECT 'water_sources', source_id FROM water_sources
    UNION ALL SELECT 'infrastructure', infra_id FROM infrastructure
    UNION ALL SELECT 'rainfall_data', rain_id FROM rainfall_data
    UNION ALL SELECT 'population_growth', city_id || '/' || year FROM population_growth
    UNION ALL SELECT 'water_tariff', tariff_id FROM water_tariff
    UNION ALL SELECT 'daily_demand', demand_id FROM daily_demand
    UNION ALL SELECT 'supply_records', supply_id FROM supply_records
    UNION ALL SELECT 'supply_disruptions', disruption_id FROM supply_disruptions
),
links AS (
    SELECT 'wards' AS table_name, 'city_id' AS rule, 'cities' AS parent, city_id AS id FROM wards
    UNION ALL SELECT 'water_sources', 'city_id', 'cities', city_id FROM water_sources
    UNION ALL SELECT 'infrastructure', 'city_id', 'cities', city_id FROM infrastructure
    UNION ALL SELECT 'rainfall_data', 'city_id', 'cities', city_id FROM rainfall_data
    UNION ALL SELECT 'population_growth', 'city_id', 'cities', city_id FROM population_growth
    UNION ALL SELECT 'water_tariff', 'city_id', 'cities', city_id FROM water_tariff
    UNION ALL SELECT 'daily_demand', 'city_id', 'cities', city_id FROM daily_demand
    UNION ALL SELECT 'supply_records', 'city_id', 'cities', city_id FROM supply_records
    UNION ALL SELECT 'supply_disruptions', 'city_id', 'cities', city_id FROM supply_disruptions
    UNION ALL SELECT 'infrastructure', 'ward_id', 'wards', ward_id FROM infrastructure
    UNION ALL SELECT 'daily_demand', 'ward_id', 'wards', ward_id FROM daily_demand
    UNION ALL SELECT 'supply_records', 'ward_id', 'wards', ward_id FROM supply_records
    UNION ALL SELECT 'supply_records', 'demand_id', 'daily_demand', demand_id FROM supply_records
    UNION ALL SELECT 'supply_records', 'source_id', 'water_sources', source_id FROM supply_records
)
SELECT table_name, 'primary_key' AS rule, sum(copies)::BIGINT AS rows_checked,
    sum(copies - 1)::BIGINT AS violations, count(*) FILTER (copies > 1) AS bad_keys
FROM (SELECT table_name, id, count(*) AS copies FROM primary_keys GROUP BY ALL)
GROUP BY table_name
UNION ALL
SELECT l.table_name, rule, count(*), count(l.id) FILTER (p.id IS NULL), count(DISTINCT l.id) FILTER (p.id IS NULL)
FROM links l LEFT JOIN (SELECT DISTINCT * FROM primary_keys) p ON p.table_name = l.parent AND p.id = l.id
GROUP BY l.table_name, rule
