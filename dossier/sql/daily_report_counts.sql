-- Gap-free daily series per country with a running total.
WITH countries AS (SELECT DISTINCT country FROM report_catalog WHERE country IS NOT NULL),
days AS (SELECT country, CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS day FROM countries),
counts AS (
    SELECT country, date_published AS day, count(DISTINCT version_id) AS reports FROM report_catalog
    WHERE country IS NOT NULL AND version_id IS NOT NULL AND date_published BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
    GROUP BY 1, 2
)
SELECT d.country, d.day, coalesce(c.reports, 0)::BIGINT AS reports,
    sum(coalesce(c.reports, 0)) OVER (PARTITION BY d.country ORDER BY d.day)::BIGINT AS running_total
FROM days d LEFT JOIN counts c ON c.country = d.country AND c.day = d.day
