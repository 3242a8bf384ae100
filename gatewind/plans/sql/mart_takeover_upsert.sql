WITH fact_target AS (SELECT * FROM mart_departures),
     fact_batch AS (SELECT * FROM ${fact_departure_full})
SELECT * FROM ${upserted_fact}
