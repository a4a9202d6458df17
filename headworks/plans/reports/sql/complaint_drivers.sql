-- Correlation of complaints with an outage's length and with its reach.
WITH ward_rows AS (
    SELECT *, unnest(list_distinct(string_split(coalesce(affected_wards, ''), '|'))) AS item
    FROM (SELECT DISTINCT * FROM supply_disruptions)
),
complete AS (
    FROM ward_rows
    WHERE complaint_count IS NOT NULL AND duration_hours IS NOT NULL AND population_affected IS NOT NULL
),
measured AS (
    SELECT 'duration_hours' AS driver, count(*) AS n, corr(duration_hours, complaint_count) AS c FROM complete
    UNION ALL
    SELECT 'population_affected', count(*), corr(population_affected, complaint_count) FROM complete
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
SELECT driver, n, r, if(tail < 1e-12, 0, tail) AS p_value,
    (driver = 'duration_hours') = coalesce(
        (SELECT abs(r) FROM tested WHERE driver = 'duration_hours')
            > (SELECT abs(r) FROM tested WHERE driver = 'population_affected'),
        false
    ) AS is_stronger
FROM tails
