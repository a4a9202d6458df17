-- Each city's registered, active and used sources, and its readings off the active ones.
WITH readings AS (SELECT DISTINCT * FROM supply_records WHERE source_id IS NOT NULL)
SELECT city_id,
    list_sort(ARRAY(SELECT source_id FROM water_sources w WHERE w.city_id = c.city_id)) AS source_ids,
    list_sort(ARRAY(SELECT source_id FROM water_sources w WHERE w.city_id = c.city_id AND is_active))
        AS active_source_ids,
    list_sort(ARRAY(SELECT DISTINCT source_id FROM readings r WHERE r.city_id = c.city_id)) AS used_source_ids,
    (
        SELECT count(*) FROM readings r
        WHERE r.city_id = c.city_id
            AND r.source_id NOT IN (SELECT source_id FROM water_sources w WHERE w.city_id = c.city_id AND is_active)
    ) AS records_off_active
FROM cities c
