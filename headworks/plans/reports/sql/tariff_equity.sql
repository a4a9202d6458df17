-- Every slab with its burden on a household, its city's water loss and its tariff's structure.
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
SELECT t.*, city_name, state, actual_lpcd, population_density_per_km2, zone, climate_zone, avg_nrw_pct,
    round_even(fixed_monthly_charge_inr / 15000 * 100, 2) AS affordability_burden_pct, tariff_structure
FROM water_tariff t
LEFT JOIN cities USING (city_id) LEFT JOIN losses USING (city_id) LEFT JOIN structures USING (city_id)
