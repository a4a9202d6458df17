-- Months ranked by their ward-level complaints.
WITH ward_rows AS (
    SELECT *, unnest(list_distinct(string_split(coalesce(affected_wards, ''), '|'))) AS item
    FROM (SELECT DISTINCT * FROM supply_disruptions)
),
totals AS (
    SELECT year(start_date)::INT AS year, month(start_date)::INT AS month,
        sum(coalesce(complaint_count, 0))::BIGINT AS complaint_count
    FROM ward_rows
    GROUP BY ALL
)
SELECT *, (row_number() OVER (ORDER BY complaint_count DESC, year, month))::INT AS peak_rank FROM totals
