SELECT DISTINCT * EXCLUDE (loaded_ts) FROM ${typed_weather}
