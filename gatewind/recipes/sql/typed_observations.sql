SELECT * FROM ${typed_weather}
