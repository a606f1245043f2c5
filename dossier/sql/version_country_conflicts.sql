-- Version ids listed under several countries.
SELECT version_id, count(DISTINCT country) AS countries, min(country) AS first_country, max(country) AS last_country FROM report_catalog WHERE version_id IS NOT NULL AND country IS NOT NULL GROUP BY version_id HAVING count(DISTINCT country) >= 2
