-- First slabs that are free, or dear although people get little water.
WITH supply AS (
    SELECT * REPLACE (CASE WHEN nrw_pct > 55 THEN 55 ELSE nrw_pct END AS nrw_pct)
    FROM (SELECT DISTINCT * FROM supply_records)
),
losses AS (SELECT city_id, avg(nrw_pct) AS avg_nrw_pct FROM supply GROUP BY city_id),
structures AS (
    SELECT city_id,
        CASE WHEN count(rate_per_kl_inr) = count(*)
            AND list(rate_per_kl_inr ORDER BY slab_number) = list(rate_per_kl_inr ORDER BY rate_per_kl_inr)
            THEN 'Progressive' ELSE 'Regressive' END AS tariff_structure
    FROM water_tariff
    GROUP BY city_id
)
SELECT tariff_id, city_id, city_name, actual_lpcd, rate_per_kl_inr, fixed_monthly_charge_inr,
    round_even(fixed_monthly_charge_inr / 15000 * 100, 2) AS affordability_burden_pct, avg_nrw_pct,
    if(rate_per_kl_inr = 0, 1, 0) AS is_zero_rate,
    if(actual_lpcd < 100 AND rate_per_kl_inr > 2, 1, 0) AS equity_flag, tariff_structure
FROM water_tariff
LEFT JOIN cities USING (city_id) LEFT JOIN losses USING (city_id) LEFT JOIN structures USING (city_id)
WHERE slab_number = 1
