-- Ward-level outages in flood years and in other years.
WITH ward_rows AS (
    SELECT *, unnest(list_distinct(string_split(coalesce(affected_wards, ''), '|'))) AS item
    FROM (SELECT DISTINCT * FROM supply_disruptions)
)
SELECT if(year(start_date) IN (2017, 2020, 2022), 'Flood Year', 'Non-Flood Year') AS is_flood_year_flag,
    avg(duration_hours) AS avg_duration_hours, avg(num_wards_affected) AS avg_wards_affected,
    avg(estimated_supply_loss_mld) AS avg_supply_loss_mld, count(cause) AS total_events,
    count(*) FILTER (cause = 'Monsoon Flooding') AS monsoon_flooding_events
FROM ward_rows
GROUP BY ALL
