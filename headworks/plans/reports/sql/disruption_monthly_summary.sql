-- Ward-level outages by city, month and cause.
WITH ward_rows AS (
    SELECT *, unnest(list_distinct(string_split(coalesce(affected_wards, ''), '|'))) AS item
    FROM (SELECT DISTINCT * FROM supply_disruptions)
)
SELECT city_id, year(start_date)::INT AS year, month(start_date)::INT AS month, cause,
    avg(duration_hours) AS avg_duration_hours,
    sum(coalesce(population_affected, 0))::BIGINT AS total_population_affected,
    sum(coalesce(complaint_count, 0))::BIGINT AS sum_complaint_count,
    count(*) AS event_count, avg(resolved::INT) AS resolved_rate
FROM ward_rows
WHERE cause IS NOT NULL
GROUP BY ALL
