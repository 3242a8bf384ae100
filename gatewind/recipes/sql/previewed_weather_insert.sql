SELECT * FROM ${stage_weather_incremental}
