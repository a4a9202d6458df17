-- Student's test of outage length in flood years against other years.
WITH ward_rows AS (
    SELECT *, unnest(list_distinct(string_split(coalesce(affected_wards, ''), '|'))) AS item
    FROM (SELECT DISTINCT * FROM supply_disruptions)
),
samples AS (
    SELECT if(year(start_date) IN (2017, 2020, 2022), duration_hours, NULL) AS flood,
        if(year(start_date) IN (2017, 2020, 2022), NULL, duration_hours) AS other
    FROM ward_rows
),
moments AS (
    SELECT count(flood) AS n_flood, count(other) AS n_other, avg(flood) AS mean_flood, avg(other) AS mean_other,
        nullif(var_pop(flood) * count(flood) + var_pop(other) * count(other), 0) AS squares
    FROM samples
),
tested AS (
    SELECT *, greatest(n_flood + n_other - 2, 1) AS dof,
        (mean_flood - mean_other) / sqrt(squares / dof * (1 / n_flood + 1 / n_other)) AS t
    FROM moments
),
-- Twice the Student t density's area beyond |t|, by the midpoint rule with x = |t| + u / (1 - u).
tails AS (
    SELECT *, 2 * exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(dof * pi()) * (
        SELECT avg(pow(1 + pow(abs(t) + u / (1 - u), 2) / dof, -(dof + 1) / 2) / pow(1 - u, 2))
        FROM (SELECT (range + 0.5) / 400000 AS u FROM range(400000))
    ) AS tail
    FROM tested
)
SELECT n_flood, n_other, mean_flood, mean_other, t AS t_statistic, if(tail < 1e-12, 0, tail) AS p_value,
    coalesce(tail < 0.05, false) AS significant
FROM tails
