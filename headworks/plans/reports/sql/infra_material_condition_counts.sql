-- Wards by city name and pipe material, and by city name and pipe condition.
WITH pipes AS (FROM infrastructure JOIN cities USING (city_id))
SELECT 'material' AS attribute, city_name, pipeline_material AS category, count(*) AS ward_count
FROM pipes WHERE pipeline_material IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'condition', city_name, pipeline_condition, count(*)
FROM pipes WHERE pipeline_condition IS NOT NULL GROUP BY ALL
