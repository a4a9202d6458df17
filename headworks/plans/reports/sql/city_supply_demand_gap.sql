-- Mean supply, demand and service for each city and year.
WITH supply AS (
    SELECT * REPLACE (CASE WHEN nrw_pct > 55 THEN 55 ELSE nrw_pct END AS nrw_pct)
    FROM (SELECT DISTINCT * FROM supply_records)
)
SELECT city_id, year(date)::INT AS year, avg(actual_supply_mld) AS actual_supply_mld,
    avg(demand_mld) AS demand_mld, avg(s.supply_deficit_mld) AS supply_deficit_mld,
    avg(hours_of_supply) AS avg_hours_supply_per_day, avg(s.nrw_pct) AS nrw_pct,
    avg(s.nrw_pct - c.nrw_pct) AS metering_pct, avg(supply_efficiency_pct) AS supply_efficiency_pct,
    city_name, state, zone, climate_zone, if(avg(s.supply_deficit_mld) > 0, 1, 0) AS supply_deficit_flag
FROM supply s LEFT JOIN cities c USING (city_id)
GROUP BY ALL
