-- Each ward's four-week mean rolled forward twelve times, added up by city.
WITH RECURSIVE weeks AS (
    SELECT last(city_id ORDER BY date, demand_id) AS city_id, 0 AS forecast_week,
        list(estimated_demand_mld ORDER BY date DESC, demand_id DESC)[1:4] AS newest_first
    FROM (SELECT DISTINCT * FROM daily_demand WHERE estimated_demand_mld IS NOT NULL)
    GROUP BY ward_id
    UNION ALL
    SELECT city_id, forecast_week + 1, list_prepend(list_avg(newest_first), newest_first)[1:4]
    FROM weeks
    WHERE forecast_week < 12
)
SELECT city_id, forecast_week, count(*) AS n_wards, sum(newest_first[1]) AS forecast_mld
FROM weeks WHERE forecast_week > 0 GROUP BY ALL
