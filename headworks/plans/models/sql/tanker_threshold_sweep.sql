-- Recall and precision of each shortfall threshold for each city, and the one to use.
WITH trials AS (
    SELECT city_id, is_tanker_supplement AS sent, supply_efficiency_pct, unnest(range(5, 95, 5))::INT AS threshold_pct
    FROM (SELECT DISTINCT * FROM supply_records)
    WHERE supply_efficiency_pct IS NOT NULL AND is_tanker_supplement IS NOT NULL
),
swept AS (
    SELECT city_id, threshold_pct, count(*) FILTER (supply_efficiency_pct <= 100 - threshold_pct) AS n_flagged,
        count(*) FILTER (supply_efficiency_pct <= 100 - threshold_pct AND sent) AS true_positives,
        coalesce(true_positives / nullif(count(*) FILTER (sent), 0), 0) AS recall_score,
        coalesce(true_positives / nullif(n_flagged, 0), 0) AS precision_score
    FROM trials
    GROUP BY city_id, threshold_pct
)
SELECT *, threshold_pct = coalesce(max(threshold_pct) FILTER (recall_score >= 0.8) OVER (PARTITION BY city_id), 50)
    AS is_chosen
FROM swept
