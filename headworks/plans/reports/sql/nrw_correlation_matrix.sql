-- Pairwise correlations of water loss, leakage and pipe age over all readings.
WITH supply AS (
    SELECT * REPLACE (CASE WHEN nrw_pct > 55 THEN 55 ELSE nrw_pct END AS nrw_pct)
    FROM (SELECT DISTINCT * FROM supply_records)
),
readings AS (
    SELECT supply_id, s.nrw_pct, s.nrw_pct - c.nrw_pct AS nrw_vs_benchmark, estimated_leakage_pct,
        pipe_age_years::DOUBLE AS pipe_age_years
    FROM supply s LEFT JOIN cities c USING (city_id) LEFT JOIN infrastructure USING (ward_id)
    -- A reading without values gives every pair its row, also when there are no others.
    UNION ALL SELECT '', NULL, NULL, NULL, NULL
),
cells AS (FROM readings UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (supply_id)))))
SELECT a.name AS variable_a, b.name AS variable_b, count(a.x + b.x) AS n,
    CASE WHEN count(DISTINCT a.x + 0 * b.x) > 1 AND count(DISTINCT b.x + 0 * a.x) > 1 THEN corr(a.x, b.x) END AS r
FROM cells a JOIN cells b USING (supply_id)
GROUP BY a.name, b.name
