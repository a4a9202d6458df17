-- Pipe age, leakage and the shares of poor and old networks for each city.
SELECT city_id, city_name, state, avg(pipe_age_years) AS avg_pipe_age,
    avg(estimated_leakage_pct) AS avg_leakage_pct,
    avg(if(pipeline_condition = 'Poor', 100, 0)) AS pct_poor_condition,
    avg(if(pipe_age_years > 40, 100, 0)) AS pct_old_pipes,
    count(*) AS total_wards, count(*) FILTER (pipe_age_years > 40) AS critical_wards
FROM infrastructure JOIN cities USING (city_id)
WHERE state IS NOT NULL
GROUP BY ALL
