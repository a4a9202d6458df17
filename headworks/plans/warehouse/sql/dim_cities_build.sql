-- Every city with indicators of its climate zone and geographic zone.
SELECT *,
    if(climate_zone = 'Coastal', 1, 0) AS climate_coastal,
    if(climate_zone = 'Delta', 1, 0) AS climate_delta,
    if(climate_zone = 'Desert', 1, 0) AS climate_desert,
    if(climate_zone = 'Highland', 1, 0) AS climate_highland,
    if(climate_zone = 'Steppe', 1, 0) AS climate_steppe,
    if(zone = 'Central', 1, 0) AS zone_central,
    if(zone = 'East', 1, 0) AS zone_east,
    if(zone = 'North', 1, 0) AS zone_north,
    if(zone = 'South', 1, 0) AS zone_south,
    if(zone = 'West', 1, 0) AS zone_west
FROM cities
