SELECT staged.*, hub.dwh_dk AS airport_dk
FROM ${stage_weather_full} staged
LEFT JOIN airports hub ON hub.src_iata_id = 'JFK'
WHERE staged.icao_code = 'KJFK'
