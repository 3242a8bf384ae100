SELECT * FROM ${stage_flights_incremental}
