-- Each ward's last reading, four-week deficit, trend and tanker count.
SELECT ward_id, supply_id, city_id, date, supply_deficit_mld, hours_of_supply,
    avg(supply_deficit_mld) OVER (weeks ROWS 3 PRECEDING) AS deficit_roll_4w_avg,
    coalesce(supply_deficit_mld - lag(supply_deficit_mld) OVER weeks, 0) AS deficit_trend,
    round_even(if(supply_deficit_mld < 0, 0, supply_deficit_mld * 1000 / 10), 0)::BIGINT AS recommended_tankers
FROM (SELECT DISTINCT * FROM supply_records)
WINDOW weeks AS (PARTITION BY ward_id ORDER BY date, supply_id)
QUALIFY lead(supply_id) OVER weeks IS NULL
