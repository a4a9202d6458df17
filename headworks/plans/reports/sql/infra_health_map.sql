-- Every pipe record with its risk score, colour and age class.
WITH pipes AS (
    SELECT *,
        CASE pipeline_condition WHEN 'Good' THEN 2 WHEN 'Fair' THEN 1 WHEN 'Poor' THEN 0 END AS code,
        round_even(pipe_age_years / 60 * 0.4 + estimated_leakage_pct / 100 * 0.4 + code / 2 * 0.2, 3) AS risk_score
    FROM infrastructure
)
SELECT infra_id, p.ward_id, p.city_id, pipeline_material, pipe_age_years, pipeline_condition,
    estimated_leakage_pct, last_major_repair_year, ward_name, ward_type, city_name, state, zone, climate_zone,
    risk_score, ['Red', 'Amber', 'Green'][code + 1] AS condition_color,
    CASE
        WHEN pipe_age_years BETWEEN 1 AND 10 THEN 'New (0-10y)'
        WHEN pipe_age_years BETWEEN 11 AND 25 THEN 'Mid (10-25y)'
        WHEN pipe_age_years BETWEEN 26 AND 40 THEN 'Aging (25-40y)'
        WHEN pipe_age_years BETWEEN 41 AND 100 THEN 'Old (40y+)'
    END AS age_category
FROM pipes p LEFT JOIN wards w ON w.ward_id = p.ward_id LEFT JOIN cities c ON c.city_id = p.city_id
