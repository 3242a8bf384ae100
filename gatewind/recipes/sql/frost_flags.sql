SELECT icao_code, local_datetime, air_temp, (air_temp < 0)::SMALLINT AS cold FROM ${typed_weather}
