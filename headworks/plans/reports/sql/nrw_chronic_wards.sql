-- Wards with three or more successive months far above the benchmark.
WITH supply AS (
    SELECT * REPLACE (CASE WHEN nrw_pct > 55 THEN 55 ELSE nrw_pct END AS nrw_pct)
    FROM (SELECT DISTINCT * FROM supply_records)
),
monthly AS (
    SELECT ward_id, city_id, year(date)::INT AS year, month(date)::INT AS month, avg(nrw_pct) AS nrw_pct
    FROM supply
    GROUP BY ALL
),
judged AS (
    SELECT m.*, m.nrw_pct - c.nrw_pct AS nrw_vs_benchmark,
        coalesce(nrw_vs_benchmark > 10 + 1e-9, false)::INT AS over_threshold
    FROM monthly m LEFT JOIN cities c USING (city_id)
),
islands AS (
    SELECT *, sum(1 - over_threshold) OVER (PARTITION BY ward_id ORDER BY year, month, city_id) AS island
    FROM judged
),
runs AS (
    SELECT * EXCLUDE (island),
        (sum(over_threshold) OVER (PARTITION BY ward_id, island ORDER BY year, month, city_id))::INT AS consec
    FROM islands
)
SELECT ward_id, max(consec) AS longest_run FROM runs GROUP BY ward_id HAVING max(consec) >= 3
