-- Correlation of rainfall's departure from normal with the monthly deficit.
WITH monthly AS (
    SELECT city_id, year(date) AS year, month(date) AS month, avg(supply_deficit_mld) AS deficit
    FROM (SELECT DISTINCT * FROM supply_records)
    GROUP BY ALL
),
measured AS (
    SELECT count(deficit + departure_from_normal_pct) AS n, corr(deficit, departure_from_normal_pct) AS c
    FROM monthly JOIN rainfall_data USING (city_id, year, month)
),
tested AS (
    SELECT *, CASE WHEN n >= 3 AND NOT isnan(c) THEN c END AS r, greatest(n - 2, 1) AS dof,
        r * sqrt(dof / greatest(1 - r * r, 1e-100)) AS t
    FROM measured
),
-- Twice the Student t density's area beyond |t|, by the midpoint rule with x = |t| + u / (1 - u).
tails AS (
    SELECT *, 2 * exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(dof * pi()) * (
        SELECT avg(pow(1 + pow(abs(t) + u / (1 - u), 2) / dof, -(dof + 1) / 2) / pow(1 - u, 2))
        FROM (SELECT (range + 0.5) / 400000 AS u FROM range(400000))
    ) AS tail
    FROM tested
)
SELECT n, r, if(tail < 1e-12, 0, tail) AS p_value FROM tails
