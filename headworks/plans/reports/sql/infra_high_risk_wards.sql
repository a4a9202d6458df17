-- Wards with pipes over 40 years old, numbered from the worst leakage.
WITH pipes AS (
    SELECT *,
        CASE pipeline_condition WHEN 'Good' THEN 2 WHEN 'Fair' THEN 1 WHEN 'Poor' THEN 0 END AS code,
        round_even(pipe_age_years / 60 * 0.4 + estimated_leakage_pct / 100 * 0.4 + code / 2 * 0.2, 3) AS risk_score
    FROM infrastructure
)
SELECT p.ward_id, row_number() OVER (ORDER BY estimated_leakage_pct DESC NULLS LAST, p.ward_id) AS list_position,
    ward_name, city_name, state, zone, pipe_age_years, pipeline_condition, estimated_leakage_pct,
    pipeline_material, last_major_repair_year, risk_score
FROM pipes p LEFT JOIN wards w ON w.ward_id = p.ward_id LEFT JOIN cities c ON c.city_id = p.city_id
WHERE pipe_age_years > 40
