-- Mean demand before, during and after the lockdown, by city and ward type.
WITH typed AS (
    SELECT DISTINCT d.*, ward_type,
        CASE
            WHEN year = 2020 AND covid_adjustment THEN 'COVID Apr-Jun 2020'
            WHEN year = 2019 AND month BETWEEN 4 AND 6 THEN 'Pre Apr-Jun 2019'
            WHEN year = 2021 AND month BETWEEN 4 AND 6 THEN 'Post Apr-Jun 2021'
        END AS period
    FROM daily_demand d JOIN wards USING (ward_id)
    WHERE ward_type <> ''
)
SELECT city_id, ward_type, period, avg(estimated_demand_mld) AS avg_demand
FROM typed WHERE period IS NOT NULL GROUP BY ALL
