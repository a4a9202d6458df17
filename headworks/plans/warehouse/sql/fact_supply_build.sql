-- Every distinct reading with its targets, history and loss against the city's benchmark.
WITH supply AS (
    SELECT * REPLACE (CASE WHEN nrw_pct > 55 THEN 55 ELSE nrw_pct END AS nrw_pct)
    FROM (SELECT DISTINCT * FROM supply_records)
)
SELECT s.* REPLACE (is_tanker_supplement::INT AS is_tanker_supplement),
    if(supply_deficit_mld > 0, 1, 0) AS has_deficit,
    if(supply_efficiency_pct < 50, 1, 0) AS is_anomaly,
    CASE WHEN supply_deficit_mld = 0 THEN 0 WHEN supply_deficit_mld < 0.5 THEN 1
        WHEN supply_deficit_mld < 2 THEN 2 WHEN supply_deficit_mld >= 2 THEN 3 END AS deficit_severity,
    ['No Deficit', 'Low', 'Medium', 'High'][deficit_severity + 1] AS deficit_severity_label,
    coalesce(lag(actual_supply_mld) OVER weeks, actual_supply_mld) AS supply_lag_1w,
    avg(actual_supply_mld) OVER (weeks ROWS 3 PRECEDING) AS supply_roll_4w_avg,
    avg(supply_deficit_mld) OVER (weeks ROWS 3 PRECEDING) AS deficit_roll_4w_avg,
    city_nrw_benchmark,
    nrw_pct - city_nrw_benchmark AS nrw_vs_benchmark
FROM supply s LEFT JOIN (SELECT city_id, nrw_pct::DOUBLE AS city_nrw_benchmark FROM cities) USING (city_id)
WINDOW weeks AS (PARTITION BY ward_id ORDER BY date, supply_id)
