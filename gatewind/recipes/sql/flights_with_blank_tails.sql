SELECT * REPLACE (coalesce(tail_number, '') AS tail_number) FROM raw_flights
