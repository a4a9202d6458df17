-- Ward-level outages with their city's declared flood year and the listed flood years.
WITH ward_rows AS (
    SELECT *, unnest(list_distinct(string_split(coalesce(affected_wards, ''), '|'))) AS item
    FROM (SELECT DISTINCT * FROM supply_disruptions)
)
SELECT disruption_id, nullif(item, '') AS ward_id, city_id, start_date, year(start_date)::INT AS year, cause,
    duration_hours, num_wards_affected, estimated_supply_loss_mld,
    EXISTS (
        FROM rainfall_data r WHERE r.city_id = w.city_id AND r.year = year(w.start_date) AND r.is_flood_year
    )::INT AS is_flood_year,
    (year(start_date) IN (2017, 2020, 2022))::INT AS is_flood_year_flag
FROM ward_rows w
