-- How well the business rules alone predict tanker use, with each class taken as positive.
WITH judged AS (
    SELECT is_tanker_supplement::INT AS actual,
        if((supply_deficit_mld > 1.5 AND hours_of_supply < 4)
            OR (supply_efficiency_pct < 50 AND has_slum_pocket)
            OR (supply_efficiency_pct < 60 AND supply_deficit_mld / nullif(demand_mld + 0.000001, 0) > 0.4),
            1, 0) AS predicted
    FROM (SELECT DISTINCT * FROM supply_records) LEFT JOIN wards USING (ward_id)
    WHERE is_tanker_supplement IS NOT NULL
),
classes AS (
    SELECT c AS class_value, count(*) FILTER (actual = c) AS support,
        count(*) FILTER (predicted = c) AS predicted_count,
        count(*) FILTER (actual = c AND predicted = c) AS true_positives,
        coalesce(avg((actual = c)::INT) FILTER (predicted = c), 0) AS precision_score,
        coalesce(avg((predicted = c)::INT) FILTER (actual = c), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
        coalesce(avg((predicted = c)::INT) FILTER (actual <> c), 0) AS false_positive_rate
    FROM (VALUES (0), (1)) AS codes (c) LEFT JOIN judged ON true
    GROUP BY c
)
SELECT *, avg(f1_score) OVER () AS macro_f1, precision_score > 0.8 AS criterion_met FROM classes
