-- One row for each outage and distinct item of its ward list.
WITH ward_rows AS (
    SELECT *, unnest(list_distinct(string_split(coalesce(affected_wards, ''), '|'))) AS item
    FROM (SELECT DISTINCT * FROM supply_disruptions)
)
SELECT disruption_id, city_id, nullif(item, '') AS ward_id, num_wards_affected, start_date, duration_hours, cause,
    severity, estimated_supply_loss_mld, population_affected, complaint_count, resolved::INT AS resolved,
    resolution_action, year(start_date)::INT AS year, month(start_date)::INT AS month
FROM ward_rows
