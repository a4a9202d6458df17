-- Each distinct reading with its demand estimate and deficit ratio.
WITH pairs AS (
    SELECT supply_id, demand_id, d.ward_id, d.city_id, d.date, estimated_demand_mld, actual_supply_mld,
        supply_deficit_mld, supply_deficit_mld / nullif(estimated_demand_mld + 0.000001, 0) AS ratio
    FROM (SELECT DISTINCT * FROM supply_records) JOIN (SELECT DISTINCT * FROM daily_demand) d USING (demand_id)
)
SELECT * EXCLUDE (ratio), CASE WHEN ratio < 0 THEN 0 WHEN ratio > 1 THEN 1 ELSE ratio END AS deficit_ratio
FROM pairs
