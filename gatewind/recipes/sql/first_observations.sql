SELECT icao_code, min(local_datetime) AS local_datetime FROM ${typed_weather} GROUP BY icao_code
