WITH hub AS (SELECT dwh_dk FROM airports WHERE src_iata_id = 'JFK'),
entries AS (
    SELECT 'raw' AS layer, if(len(faults) = 0, parsed_date, NULL)::TIMESTAMP AS flown FROM ${judged_flights}
    UNION ALL
    SELECT 'staged', flight_date FROM ${stage_flights_full}
    UNION ALL
    SELECT if(cause = 'unknown_airport', cause, 'no_weather'), flight_dep_scheduled_ts
    FROM ${flights_missing_from_fact}
    UNION ALL
    SELECT if((FROM hub) IN (airport_origin_dk, airport_destination_dk), 'hub', 'elsewhere'), flight_scheduled_ts
    FROM ${fact_departure_full}
)
SELECT coalesce(strftime(flown, '%Y-%m'), 'malformed') AS year_month,
       count(*) FILTER (layer = 'raw') AS raw_rows,
       count(flown) FILTER (layer = 'raw') - count(*) FILTER (layer = 'staged') AS superseded_rows,
       count(*) FILTER (layer = 'staged') AS staged_rows,
       count(*) FILTER (layer = 'unknown_airport') AS unknown_airport_rows,
       count(*) FILTER (layer = 'no_weather') AS no_weather_rows,
       count(*) FILTER (layer IN ('hub', 'elsewhere')) AS fact_rows,
       count(*) FILTER (layer = 'hub') AS hub_rows
FROM entries
GROUP BY ALL
