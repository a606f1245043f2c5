-- Keys held more than once in the target.
SELECT country, version_id, count(*) AS copies, count(DISTINCT headline) AS distinct_headlines, max(loaded_at) AS last_loaded_at FROM reports WHERE country IS NOT NULL AND version_id IS NOT NULL GROUP BY country, version_id HAVING count(*) >= 2
