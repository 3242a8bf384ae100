WITH mart_departures AS (SELECT * EXCLUDE (load_action) FROM ${fact_departure_incremental})
SELECT * FROM ${flights_full_data}
