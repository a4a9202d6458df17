-- Outages by cause, each counted once for every ward that it lists.
WITH ward_rows AS (
    SELECT *, unnest(list_distinct(string_split(coalesce(affected_wards, ''), '|'))) AS item
    FROM (SELECT DISTINCT * FROM supply_disruptions)
)
SELECT cause, avg(duration_hours) AS avg_duration_hours,
    sum(coalesce(population_affected, 0))::BIGINT AS total_population_affected,
    sum(coalesce(complaint_count, 0))::BIGINT AS sum_complaint_count,
    count(*) AS total_events, count(*) FILTER (resolved) AS resolved_count,
    avg(estimated_supply_loss_mld) AS avg_supply_loss_mld, avg(if(resolved, 100, 0)) AS resolved_rate_pct
FROM ward_rows
WHERE cause IS NOT NULL
GROUP BY cause
