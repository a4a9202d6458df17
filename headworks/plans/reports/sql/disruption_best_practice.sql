-- The action used most often for each cause.
WITH ward_rows AS (
    SELECT *, unnest(list_distinct(string_split(coalesce(affected_wards, ''), '|'))) AS item
    FROM (SELECT DISTINCT * FROM supply_disruptions)
)
SELECT cause, resolution_action AS best_practice_action, count(*) AS times_used
FROM ward_rows
WHERE cause IS NOT NULL AND resolution_action IS NOT NULL
GROUP BY cause, resolution_action
QUALIFY row_number() OVER (PARTITION BY cause ORDER BY count(*) DESC, resolution_action) = 1
