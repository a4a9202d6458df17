-- The weekly gap in litres a person between residential and slum wards.
WITH demand AS (
    SELECT * REPLACE (CASE WHEN lpcd_used > 250 THEN 250 ELSE lpcd_used END AS lpcd_used)
    FROM (SELECT DISTINCT * FROM daily_demand)
),
weekly AS (
    SELECT date_trunc('week', date)::DATE AS week_start, ward_type, count(*) AS n, avg(lpcd_used) AS lpcd
    FROM demand JOIN wards USING (ward_id)
    WHERE lpcd_used IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, s.n AS n_slum, r.n AS n_residential, s.lpcd AS slum_lpcd, r.lpcd AS residential_lpcd,
    r.lpcd - s.lpcd AS gap, gap > 80 + 1e-9 AS is_alert
FROM weekly s JOIN weekly r USING (week_start)
WHERE s.ward_type = 'Slum/Informal' AND r.ward_type = 'Residential'
