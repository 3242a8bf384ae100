SELECT * EXCLUDE (date_end), '3000-01-01 00:00:00' AS date_end FROM ${weather_history}
