-- Ward-level outages by city, cause and severity.
WITH ward_rows AS (
    SELECT *, unnest(list_distinct(string_split(coalesce(affected_wards, ''), '|'))) AS item
    FROM (SELECT DISTINCT * FROM supply_disruptions)
)
SELECT city_id, cause, severity, count(*) AS event_count, city_name
FROM ward_rows LEFT JOIN cities USING (city_id)
WHERE cause IS NOT NULL AND severity IS NOT NULL
GROUP BY ALL
