-- The first report of each station and time.
SELECT *
FROM ${typed_weather}
QUALIFY 1 = row_number() OVER (
    PARTITION BY icao_code, local_datetime
    ORDER BY loaded_ts, air_temp, p0_station_lvl, p_sea_lvl, humidity, wind_direction NULLS FIRST,
             wind_speed NULLS FIRST, max_gust_speed NULLS FIRST, phenomena_observed NULLS FIRST,
             phenomena_significant NULLS FIRST, total_cloud_cover, visibility, dewpoint_temp NULLS FIRST
)
