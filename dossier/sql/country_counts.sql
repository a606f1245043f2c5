-- Reports stored in the run per requested country, plus the others.
WITH stored AS (SELECT country, version_id, min(loaded_at) AS loaded_at FROM reports WHERE loaded_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND loaded_at < TIMESTAMPTZ '2025-06-30 12:34:56.6+00' GROUP BY ALL),
wanted AS (SELECT unnest(['India', 'China', 'South Korea', 'Hong Kong', 'Taiwan', 'Thailand', 'Singapore', 'Indonesia', 'Malaysia', 'Vietnam', 'missing']) AS country),
counted AS (
    SELECT CASE WHEN country IN ('India', 'China', 'South Korea', 'Hong Kong', 'Taiwan', 'Thailand', 'Singapore', 'Indonesia', 'Malaysia', 'Vietnam') AND loaded_at < TIMESTAMPTZ '2025-06-24 00:00:00+00' THEN country ELSE 'missing' END AS country, count(*) AS n
    FROM stored GROUP BY 1
),
counts AS (SELECT w.country, coalesce(c.n, 0)::BIGINT AS n FROM wanted w LEFT JOIN counted c ON c.country = w.country)
SELECT country, n FROM counts
