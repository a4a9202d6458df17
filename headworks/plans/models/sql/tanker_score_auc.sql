-- ROC AUC of the deficit as a score for tanker use, from the rank sum of the positives.
WITH scoped AS (
    SELECT unnest(['all', 'city:' || city_id]) AS scope, supply_deficit_mld AS score, is_tanker_supplement AS sent
    FROM (SELECT DISTINCT * FROM supply_records)
    WHERE supply_deficit_mld IS NOT NULL AND is_tanker_supplement IS NOT NULL
),
ranked AS (
    SELECT scope, sent,
        rank() OVER (PARTITION BY scope ORDER BY score) + (count(*) OVER (PARTITION BY scope, score) - 1) / 2 AS place
    FROM scoped
    UNION ALL SELECT 'all', NULL, NULL
)
SELECT scope, count(*) FILTER (sent) AS n_positive, count(*) FILTER (NOT sent) AS n_negative,
    (sum(place) FILTER (sent) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked
GROUP BY scope
