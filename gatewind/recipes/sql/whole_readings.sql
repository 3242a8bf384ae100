SELECT icao_code,
       local_datetime,
       round(air_temp)::INT AS air_temp,
       round(visibility)::SMALLINT AS visibility,
       wind_speed::DOUBLE AS wind_speed
FROM ${typed_weather}
