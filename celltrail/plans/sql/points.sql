-- Final modes as written: after a base car, bus becomes car; a base subway near
-- a subway stop becomes car, otherwise bus before any base car and subway after.
SELECT imsi, ts, cell, lon, lat, distance_m, dt_s, speed, nearest, base_mode, mode,
       CASE WHEN mode IN ('car', 'bus') AND v > 110000 THEN round_even(110000.0 * (v - 10000) / v, 0)
            WHEN mode = 'subway' AND v > 220000 THEN round_even(220000.0 * (v - 10000) / v, 0)
            ELSE v END / 10000.0 AS damped_speed
FROM (
    SELECT *,
           CAST(round(speed * 10000) AS BIGINT) AS v,
           CASE WHEN base_mode = 'bus' AND seen_car THEN 'car'
                WHEN base_mode = 'subway' AND near_subway THEN 'car'
                WHEN base_mode = 'subway' AND seen_car THEN 'subway'
                WHEN base_mode = 'subway' THEN 'bus'
                ELSE base_mode END AS mode
    FROM (
        SELECT *,
               bool_or(base_mode = 'car') OVER (PARTITION BY imsi ORDER BY ts ROWS UNBOUNDED PRECEDING) AS seen_car,
               len(list_filter(nearest, lambda x: contains(x.name, '地铁') AND x.distance_m < 1500)) > 0 AS near_subway
        FROM base_modes
    )
)
