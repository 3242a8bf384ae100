-- The well-formed raw observations, typed, repeats included.
SELECT * EXCLUDE (parsed_time, faults) REPLACE (
           parsed_time AS local_datetime,
           round(air_temp::DECIMAL(18, 10), 1)::DECIMAL(3, 1) AS air_temp,
           round(p0_station_lvl::DECIMAL(18, 10), 1)::DECIMAL(4, 1) AS p0_station_lvl,
           round(p_sea_lvl::DECIMAL(18, 10), 1)::DECIMAL(4, 1) AS p_sea_lvl,
           round(visibility::DECIMAL(18, 10), 1)::DECIMAL(3, 1) AS visibility,
           round(dewpoint_temp::DECIMAL(18, 10), 1)::DECIMAL(3, 1) AS dewpoint_temp,
           humidity::INT AS humidity,
           wind_speed::INT AS wind_speed,
           max_gust_speed::INT AS max_gust_speed
       )
FROM ${judged_weather}
WHERE len(faults) = 0
