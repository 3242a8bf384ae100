-- Staged observations with their flags, weather type and rounded temperature.
WITH flagged AS (
    SELECT *,
           concat_ws('|', phenomena_observed, phenomena_significant) AS phrases,
           (air_temp < 0)::SMALLINT AS cold,
           contains(phrases, 'rain')::SMALLINT AS rain,
           contains(phrases, 'snow')::SMALLINT AS snow,
           contains(phrases, 'thunderstorm')::SMALLINT AS thunderstorm,
           contains(phrases, 'drizzle')::SMALLINT AS drizzle,
           regexp_matches(phrases, 'fog|mist')::SMALLINT AS fog_mist
    FROM ${stage_weather_full}
)
SELECT icao_code,
       concat(cold, rain, snow, thunderstorm, drizzle, fog_mist) AS weather_type_dk,
       cold, rain, snow, thunderstorm, drizzle, fog_mist,
       round(air_temp)::INT AS t,
       max_gust_speed AS max_gws,
       wind_speed AS w_speed,
       local_datetime,
       loaded_ts
FROM flagged
