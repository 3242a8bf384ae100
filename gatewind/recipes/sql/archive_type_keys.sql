SELECT airport_dk, date_start, weather_type_dk,
       cold::VARCHAR || rain || snow || thunderstorm || drizzle || fog_mist AS key_from_flags
FROM weather_archive
