WITH marker AS (SELECT marker_ts FROM ${flow_markers} WHERE flow_name = 'fact_departure'),
fact_target AS (
    WITH raw_flights AS (SELECT * FROM raw_flights WHERE loaded_ts <= (FROM marker)),
         raw_weather AS (SELECT * FROM raw_weather WHERE loaded_ts <= (FROM marker))
    SELECT * FROM ${fact_departure_full}
),
fact_batch AS (SELECT * FROM ${fact_departure_full} WHERE loaded_ts > (FROM marker))
SELECT * EXCLUDE (previous_author) FROM ${upserted_fact}
