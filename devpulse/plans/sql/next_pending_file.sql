-- The earliest closed hour of the default window that no 'done' ledger row covers.
WITH hours AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2024-01-15 00:00:00+00',
                                  TIMESTAMPTZ '2024-01-20 23:00:00+00', INTERVAL 1 HOUR)) AS hour
)
SELECT h.hour,
       strftime(h.hour AT TIME ZONE 'UTC', '%Y-%m-%d') || '-' ||
       CAST(hour(h.hour AT TIME ZONE 'UTC') AS VARCHAR) || '.json.gz' AS file_name
FROM hours h
WHERE h.hour + INTERVAL 1 HOUR <= TIMESTAMPTZ '2024-01-21 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM pipeline_files p WHERE p.sim_hour = h.hour AND p.status = 'done')
ORDER BY h.hour LIMIT 1
