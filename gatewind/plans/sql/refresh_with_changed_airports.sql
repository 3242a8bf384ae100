-- At first only the hub has weather. A stored flight is written again if it now gets another airport's.
WITH fact_target AS (
    WITH airports AS (
        SELECT * REPLACE (if(src_iata_id = 'JFK', icao_code, NULL) AS icao_code)
        FROM airports
        WHERE src_iata_id = 'JFK'
           OR src_iata_id IN (SELECT destination FROM ${stage_flights_full} WHERE origin = 'JFK')
    )
    SELECT * FROM ${fact_departure_full}
),
coverage AS (SELECT airport_dk, min(date_start) AS first_start FROM ${weather_history} GROUP BY airport_dk),
unmoved AS (
    SELECT fact_target.*
    FROM fact_target LEFT JOIN coverage ON airport_dk = airport_origin_dk
    WHERE if(first_start <= flight_scheduled_ts, airport_origin_dk, airport_destination_dk)
        = (SELECT dwh_dk FROM airports WHERE src_iata_id = 'JFK')
),
fact_batch AS (
    SELECT * FROM ${fact_departure_full}
    ANTI JOIN unmoved USING (flight_scheduled_ts, flight_number, airport_origin_dk, airport_destination_dk)
)
SELECT * EXCLUDE (previous_author) FROM ${upserted_fact}
