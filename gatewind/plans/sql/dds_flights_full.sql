-- Staged flights with their times and airport keys.
WITH timed AS (
    SELECT *,
           flight_date + to_minutes(crs_dep_time) AS scheduled,
           if(cancelled = 0, to_microseconds(round(dep_delay_min * 60000000)::BIGINT), NULL) AS delay
    FROM ${stage_flights_full}
)
SELECT flight_year AS "year",
       flight_quarter AS "quarter",
       flight_month AS "month",
       flight_date AS flight_scheduled_date,
       (flight_date + delay)::DATE AS flight_actual_date,
       scheduled AS flight_dep_scheduled_ts,
       scheduled + delay AS flight_dep_actual_ts,
       reporting_airline AS report_airline,
       tail_number,
       flight_number AS flight_number_reporting_airline,
       leaving.dwh_dk AS airport_origin_dk,
       origin AS origin_code,
       landing.dwh_dk AS airport_dest_dk,
       destination AS dest_code,
       dep_delay_min AS dep_delay_minutes,
       cancelled, cancellation_code, weather_delay, air_time, distance, loaded_ts
FROM timed
LEFT JOIN airports leaving ON leaving.src_iata_id = origin
LEFT JOIN airports landing ON landing.src_iata_id = destination
