-- One geocoded position per (imsi, ts): lowest epoch_ms, then cell, lon, lat.
SELECT imsi, ts, epoch_ms, cell, lon, lat
FROM (
    SELECT c.imsi, c.ts, c.epoch_ms, c.cell, t.lon, t.lat,
           row_number() OVER (PARTITION BY c.imsi, c.ts ORDER BY c.epoch_ms, c.cell, t.lon, t.lat) AS rn
    FROM clean_signals c
    JOIN cell_towers t ON t.cell = c.cell AND t.lon IS NOT NULL AND t.lat IS NOT NULL
)
WHERE rn = 1
