-- One row: total stored in the run, elapsed time and status.
WITH stored AS (SELECT DISTINCT country, version_id FROM reports WHERE loaded_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND loaded_at < TIMESTAMPTZ '2025-06-30 12:34:56.6+00'),
e AS (SELECT floor(epoch(TIMESTAMP '2025-06-30 12:34:56.6' - TIMESTAMP '2025-06-01 00:00:00') + 0.5)::BIGINT AS s)
SELECT (SELECT count(*) FROM stored) AS total, s AS elapsed_seconds, s // 60 AS minutes, s % 60 AS seconds, 'completed' AS status FROM e
