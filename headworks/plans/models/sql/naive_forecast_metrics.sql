-- The errors of same-as-last-week for each city and year.
WITH paired AS (
    SELECT city_id, year, estimated_demand_mld AS actual,
        actual - lag(estimated_demand_mld) OVER (PARTITION BY ward_id ORDER BY date, demand_id) AS miss
    FROM (SELECT DISTINCT * FROM daily_demand)
)
SELECT city_id, year, count(*) AS n, 100 * avg(abs(miss / nullif(actual, 0))) AS mape_pct,
    sqrt(avg(miss * miss)) AS rmse,
    CASE WHEN count(DISTINCT actual) > 1 THEN 1 - sum(miss * miss) / regr_sxx(actual, actual) END AS r2,
    coalesce(mape_pct < 10, false) AS criterion_met
FROM paired
WHERE miss IS NOT NULL
GROUP BY city_id, year
