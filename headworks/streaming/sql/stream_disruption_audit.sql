-- Each city's audit records and events, and those still unresolved.
WITH ward_rows AS (
    SELECT *, unnest(list_distinct(string_split(coalesce(affected_wards, ''), '|'))) AS item
    FROM (SELECT DISTINCT * FROM supply_disruptions)
)
SELECT city_id, count(*) AS audit_records, count(*) FILTER (NOT resolved) AS unresolved_records,
    count(DISTINCT disruption_id) AS event_count,
    count(DISTINCT disruption_id) FILTER (NOT resolved) AS unresolved_events,
    min(start_date) FILTER (NOT resolved) AS oldest_unresolved
FROM ward_rows
GROUP BY city_id
