SELECT icao_code, local_datetime, count(*) AS copies FROM ${typed_weather} GROUP BY ALL HAVING copies > 1
