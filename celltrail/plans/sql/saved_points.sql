-- Saved trajectory lines parsed back into typed points; bad lines are dropped.
SELECT imsi, ts, distance_m, dt_s, speed, cell, lon, lat, nearest, mode
FROM (
    SELECT f[1] AS imsi,
           CASE WHEN regexp_full_match(f[2], '[0-9]{14}') THEN try_strptime(f[2], '%Y%m%d%H%M%S') END AS ts,
           CASE WHEN regexp_full_match(f[3], '[0-9]+(\.0+)?') THEN CAST(regexp_extract(f[3], '^([0-9]+)', 1) AS BIGINT) END AS distance_m,
           CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS dt_s,
           CASE WHEN regexp_full_match(f[5], '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[5] AS DOUBLE) END AS speed,
           f[6] AS cell,
           TRY_CAST(regexp_extract(f[7], '^(.*?[0-9])-(.*)$', 1) AS DOUBLE) AS lon,
           TRY_CAST(regexp_extract(f[7], '^(.*?[0-9])-(.*)$', 2) AS DOUBLE) AS lat,
           [{'name': regexp_extract(x, '^(.*):([^:]*)$', 1),
             'distance_m': CASE WHEN regexp_full_match(regexp_extract(x, '^(.*):([^:]*)$', 2), '[0-9]+(\.0+)?')
                                THEN CAST(regexp_extract(regexp_extract(x, '^(.*):([^:]*)$', 2), '^([0-9]+)', 1) AS BIGINT) END}
            FOR x IN string_split(f[8], '|')] AS nearest,
           CASE f[9] WHEN '驻留' THEN 'stay' WHEN '步行' THEN 'walk' WHEN '公交车' THEN 'bus'
                     WHEN '地铁' THEN 'subway' WHEN '轿车' THEN 'car' END AS mode,
           len(f) AS n_fields,
           len(list_filter(f[1:9], lambda x: x IS NULL OR x = '')) AS n_empty
    FROM (SELECT DISTINCT line, string_split(line, ',') AS f FROM trip_point_lines)
)
WHERE n_fields >= 9 AND n_empty = 0 AND ts IS NOT NULL AND distance_m IS NOT NULL AND dt_s IS NOT NULL
  AND speed IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND mode IS NOT NULL
  AND len(list_filter(nearest, lambda e: e.name IS NULL OR e.name = '' OR e.distance_m IS NULL)) = 0
