SELECT icao_code, local_datetime, if(year(parsed_time) > 0, parsed_time, NULL) AS parsed_time
FROM ${judged_weather}
