-- Each city's service figures, outages, scores, rank and colour.
WITH supply AS (
    SELECT * REPLACE (CASE WHEN nrw_pct > 55 THEN 55 ELSE nrw_pct END AS nrw_pct)
    FROM (SELECT DISTINCT * FROM supply_records)
),
ward_rows AS (
    SELECT *, unnest(list_distinct(string_split(coalesce(affected_wards, ''), '|'))) AS item
    FROM (SELECT DISTINCT * FROM supply_disruptions)
),
service AS (
    SELECT city_id, avg(supply_efficiency_pct) AS supply_efficiency_pct,
        avg(hours_of_supply) AS avg_hours_supply_per_day, avg(nrw_pct) AS nrw_pct,
        avg(supply_deficit_mld) AS supply_deficit_mld, avg(actual_supply_mld) AS actual_supply_mld,
        avg(demand_mld) AS estimated_demand_mld
    FROM supply
    GROUP BY city_id
),
outages AS (
    SELECT city_id, count(cause) AS total_events, avg(duration_hours) AS avg_duration_hrs,
        count(*) FILTER (NOT resolved) AS unresolved_count
    FROM ward_rows
    GROUP BY city_id
),
top_causes AS (
    SELECT city_id, cause AS top_cause FROM ward_rows WHERE cause IS NOT NULL
    GROUP BY city_id, cause
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, cause) = 1
),
quotients AS (
    SELECT *, [CASE WHEN q < 0 THEN 0 WHEN q > 1 THEN 1 ELSE q END FOR q IN [
        actual_lpcd / 135, supply_deficit_mld / nullif(estimated_demand_mld + 0.000001, 0),
        nrw_pct / 60, avg_hours_supply_per_day / 24
    ]] AS clipped
    FROM service
    LEFT JOIN (SELECT city_id, city_name, state, actual_lpcd, metering_pct FROM cities) USING (city_id)
    LEFT JOIN outages USING (city_id)
    LEFT JOIN top_causes USING (city_id)
),
scored AS (
    SELECT * EXCLUDE (clipped), 100 * clipped[1] AS lpcd_score, 100 * (1 - clipped[2]) AS deficit_score,
        100 * (1 - clipped[3]) AS nrw_score, 100 * clipped[4] AS hours_score,
        round_even(lpcd_score * 0.3 + deficit_score * 0.3 + nrw_score * 0.2 + hours_score * 0.2, 2)
            AS water_health_score
    FROM quotients
)
SELECT *, (row_number() OVER (ORDER BY water_health_score DESC NULLS LAST, city_id))::INT AS rank,
    CASE WHEN water_health_score >= 70 THEN 'GREEN' WHEN water_health_score >= 50 THEN 'AMBER' ELSE 'RED' END
        AS rag_status
FROM scored
