-- Backfill downloads left after the run.
WITH stored AS (SELECT DISTINCT country, version_id FROM reports WHERE loaded_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND loaded_at < TIMESTAMPTZ '2025-06-30 12:34:56.6+00')
SELECT count(*) AS stored, greatest(0, 400 - count(*))::BIGINT AS remaining FROM stored
