-- Lags and rolling means of supply, rebuilt in full from the corrected records.
WITH winners AS (
    SELECT * FROM supply_corrections
    QUALIFY row_number() OVER (PARTITION BY supply_id ORDER BY corrected_at DESC, correction_id DESC) = 1
),
corrected AS (
    SELECT DISTINCT *, NULL::BIGINT AS correction_id FROM supply_records ANTI JOIN winners USING (supply_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (corrected_at, is_void) FROM winners WHERE NOT is_void
)
SELECT supply_id, ward_id, city_id, date, actual_supply_mld, supply_deficit_mld,
    coalesce(lag(actual_supply_mld) OVER weeks, actual_supply_mld) AS supply_lag_1w,
    avg(actual_supply_mld) OVER (weeks ROWS 3 PRECEDING) AS supply_roll_4w_avg,
    avg(supply_deficit_mld) OVER (weeks ROWS 3 PRECEDING) AS deficit_roll_4w_avg
FROM corrected
WINDOW weeks AS (PARTITION BY ward_id ORDER BY date, supply_id)
