-- Demand in the lockdown against April to June 2019, by city and ward type.
WITH typed AS (
    SELECT DISTINCT d.*, ward_type FROM daily_demand d JOIN wards USING (ward_id) WHERE ward_type <> ''
),
during AS (
    SELECT city_id, ward_type, avg(estimated_demand_mld) AS avg_demand_covid
    FROM typed WHERE year = 2020 AND covid_adjustment GROUP BY ALL
),
earlier AS (
    SELECT city_id, ward_type, avg(estimated_demand_mld) AS avg_demand_pre
    FROM typed WHERE year = 2019 AND month BETWEEN 4 AND 6 GROUP BY ALL
),
changes AS (
    SELECT *, 100 * (avg_demand_covid - avg_demand_pre) / nullif(avg_demand_pre, 0) AS demand_pct_change
    FROM during JOIN earlier USING (city_id, ward_type)
)
SELECT changes.*, avg(demand_pct_change) OVER (PARTITION BY ward_type) AS ward_type_avg_change,
    'COVID Apr-Jun 2020 vs 2019 baseline' AS period, city_name, state
FROM changes LEFT JOIN cities USING (city_id)
