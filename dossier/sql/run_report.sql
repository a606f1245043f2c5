-- Figures of the run notification.
WITH stored AS (SELECT DISTINCT country, version_id FROM reports WHERE loaded_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND loaded_at < TIMESTAMPTZ '2025-06-30 12:34:56.6+00'),
wanted AS (SELECT unnest(['India', 'China', 'South Korea', 'Hong Kong', 'Taiwan', 'Thailand', 'Singapore', 'Indonesia', 'Malaysia', 'Vietnam', 'missing']) AS country),
counted AS (
    SELECT CASE WHEN country IN ('India', 'China', 'South Korea', 'Hong Kong', 'Taiwan', 'Thailand', 'Singapore', 'Indonesia', 'Malaysia', 'Vietnam') THEN country ELSE 'missing' END AS country, count(*) AS n
    FROM stored GROUP BY 1
),
counts AS (SELECT w.country, coalesce(c.n, 0)::BIGINT AS n FROM wanted w LEFT JOIN counted c ON c.country = w.country),
total AS (SELECT sum(n) AS total FROM counts)
SELECT c.country, c.n, t.total::BIGINT AS total, CASE WHEN t.total > 0 THEN round(c.n * 100.0 / t.total, 2) END AS share_pct, 'completed' AS status FROM counts c, total t
