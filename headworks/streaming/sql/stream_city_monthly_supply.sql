-- Supply, demand and loss for each city and month, over all readings that have arrived.
WITH supply AS (
    SELECT * REPLACE (CASE WHEN nrw_pct > 55 THEN 55 ELSE nrw_pct END AS nrw_pct)
    FROM (SELECT DISTINCT * FROM supply_records)
)
SELECT city_id, year(date)::INT AS year, month(date)::INT AS month, count(*) AS record_count,
    count(*) FILTER (supply_efficiency_pct < 50) AS anomaly_count, avg(actual_supply_mld) AS actual_supply_mld,
    avg(demand_mld) AS demand_mld, avg(supply_deficit_mld) AS supply_deficit_mld,
    avg(supply_efficiency_pct) AS supply_efficiency_pct, avg(nrw_pct) AS nrw_pct
FROM supply
GROUP BY ALL
