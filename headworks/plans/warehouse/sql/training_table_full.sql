-- All estimates with their readings, with gaps filled by medians and measures scaled to 0..1.
WITH demand AS (
    SELECT * REPLACE (CASE WHEN lpcd_used > 250 THEN 250 ELSE lpcd_used END AS lpcd_used)
    FROM (SELECT DISTINCT * FROM daily_demand)
),
supply AS (
    SELECT * REPLACE (CASE WHEN nrw_pct > 55 THEN 55 ELSE nrw_pct END AS nrw_pct)
    FROM (SELECT DISTINCT * FROM supply_records)
),
pairs AS (
    SELECT d.demand_id, s.supply_id, estimated_demand_mld, lpcd_used,
        population_2019::DOUBLE AS ward_population, pipe_age_years::DOUBLE AS pipe_age_years,
        estimated_leakage_pct AS leakage_pct, storage_tank_capacity_kl::DOUBLE AS storage_capacity_kl,
        nrw_pct, hours_of_supply, supply_efficiency_pct, actual_supply_mld, supply_deficit_mld
    FROM demand d
    LEFT JOIN supply s ON s.demand_id = d.demand_id
    LEFT JOIN wards w ON w.ward_id = d.ward_id
    LEFT JOIN infrastructure i ON i.ward_id = d.ward_id
),
cells AS (
    FROM pairs UNPIVOT INCLUDE NULLS (x FOR measure IN (COLUMNS(* EXCLUDE (demand_id, supply_id))))
),
ranges AS (SELECT measure, median(x) AS middle, min(x) AS low, max(x) AS high FROM cells GROUP BY measure),
filled AS (
    SELECT *, if(high = low, 0, (coalesce(x, middle) - low) / (high - low)) AS scaled
    FROM cells JOIN ranges USING (measure)
)
SELECT demand_id, supply_id, (count(*) - count(x))::INT AS n_filled,
    max(scaled) FILTER (measure = 'estimated_demand_mld') AS estimated_demand_mld_scaled,
    max(scaled) FILTER (measure = 'lpcd_used') AS lpcd_used_scaled,
    max(scaled) FILTER (measure = 'ward_population') AS ward_population_scaled,
    max(scaled) FILTER (measure = 'pipe_age_years') AS pipe_age_years_scaled,
    max(scaled) FILTER (measure = 'leakage_pct') AS leakage_pct_scaled,
    max(scaled) FILTER (measure = 'storage_capacity_kl') AS storage_capacity_kl_scaled,
    max(scaled) FILTER (measure = 'nrw_pct') AS nrw_pct_scaled,
    max(scaled) FILTER (measure = 'hours_of_supply') AS hours_of_supply_scaled,
    max(scaled) FILTER (measure = 'supply_efficiency_pct') AS supply_efficiency_pct_scaled,
    max(scaled) FILTER (measure = 'actual_supply_mld') AS actual_supply_mld_scaled,
    max(scaled) FILTER (measure = 'supply_deficit_mld') AS supply_deficit_mld_scaled
FROM filled
GROUP BY demand_id, supply_id
