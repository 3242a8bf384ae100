WITH sent AS (SELECT row_number() OVER () AS row_id, * FROM ${typed_weather}),
places AS (
    SELECT unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM (
        SELECT ['air_temp', 'p0_station_lvl', 'p_sea_lvl', 'humidity', 'wind_direction', 'wind_speed',
                'max_gust_speed', 'phenomena_observed', 'phenomena_significant', 'total_cloud_cover',
                'visibility', 'dewpoint_temp'] AS names
    )
),
cells AS (
    SELECT *
    FROM (
        SELECT row_id, icao_code, local_datetime, loaded_ts,
               COLUMNS(* EXCLUDE (row_id, icao_code, local_datetime, loaded_ts))::VARCHAR
        FROM (SELECT * FROM sent UNION ALL SELECT 0, * FROM ${stage_weather_full})
    )
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (row_id, icao_code, local_datetime, loaded_ts))))
)
SELECT icao_code,
       local_datetime,
       kept.loaded_ts AS kept_loaded_ts,
       count(DISTINCT other.row_id) AS discarded_rows,
       max(other.loaded_ts) AS last_discarded_ts,
       array_to_string(
           list_transform(list_sort(list(DISTINCT {'place': place, 'name': name})), lambda found: found.name), ','
       ) AS differing_columns
FROM cells kept
JOIN cells other USING (icao_code, local_datetime, name)
JOIN places USING (name)
WHERE kept.row_id = 0 AND kept.cell IS DISTINCT FROM other.cell
GROUP BY icao_code, local_datetime, kept.loaded_ts
