-- Counts, shares and balancing weights of the three supply targets.
WITH readings AS (SELECT DISTINCT * FROM supply_records),
labels AS (
    SELECT 'has_deficit' AS target, if(supply_deficit_mld > 0, 1, 0) AS class_value FROM readings
    UNION ALL
    SELECT 'is_anomaly', if(supply_efficiency_pct < 50, 1, 0) FROM readings
    UNION ALL
    SELECT 'deficit_severity',
        CASE WHEN supply_deficit_mld = 0 THEN 0 WHEN supply_deficit_mld < 0.5 THEN 1
            WHEN supply_deficit_mld < 2 THEN 2 WHEN supply_deficit_mld >= 2 THEN 3 END
    FROM readings WHERE supply_deficit_mld IS NOT NULL
),
counts AS (SELECT target, class_value, count(*) AS row_count FROM labels GROUP BY ALL)
SELECT *, row_count / sum(row_count) OVER classes AS class_share,
    avg(row_count) OVER classes / row_count AS class_weight
FROM counts
WINDOW classes AS (PARTITION BY target)
