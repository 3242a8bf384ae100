SELECT * REPLACE (strftime(date_end, '%Y-%m-%d %H:%M:%S') AS date_end) FROM ${weather_history}
