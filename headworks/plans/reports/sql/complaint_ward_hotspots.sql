-- Wards ranked by the complaints of the outages that list them.
WITH ward_rows AS (
    SELECT *, unnest(list_distinct(string_split(coalesce(affected_wards, ''), '|'))) AS item
    FROM (SELECT DISTINCT * FROM supply_disruptions)
),
totals AS (
    SELECT item AS ward_id, sum(coalesce(complaint_count, 0))::BIGINT AS total_complaints
    FROM ward_rows WHERE item <> '' GROUP BY item
)
SELECT *, row_number() OVER (ORDER BY total_complaints DESC, ward_id) AS hotspot_rank, hotspot_rank <= 5 AS is_top5
FROM totals
