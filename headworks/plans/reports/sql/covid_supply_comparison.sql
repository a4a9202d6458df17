-- Hours of supply and water loss in April to June of 2020 and of 2019.
WITH supply AS (
    SELECT * REPLACE (CASE WHEN nrw_pct > 55 THEN 55 ELSE nrw_pct END AS nrw_pct)
    FROM (SELECT DISTINCT * FROM supply_records)
),
periods AS (
    SELECT year(date) AS year, avg(hours_of_supply) AS mean_hours, avg(nrw_pct) AS mean_nrw
    FROM supply WHERE year(date) IN (2019, 2020) AND quarter(date) = 2 GROUP BY ALL
)
SELECT max(mean_hours) FILTER (year = 2020) AS avg_hours_covid, max(mean_hours) FILTER (year = 2019) AS avg_hours_pre,
    max(mean_nrw) FILTER (year = 2020) AS avg_nrw_covid, max(mean_nrw) FILTER (year = 2019) AS avg_nrw_pre
FROM periods
WHERE (SELECT count(*) FROM periods) = 2
