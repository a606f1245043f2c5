-- The five brokers with most loaded reports per country.
WITH counted AS (
    SELECT country, contributor, count(DISTINCT version_id) AS reports FROM reports
    WHERE contributor IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM (
    SELECT country, row_number() OVER (PARTITION BY country ORDER BY reports DESC, contributor ASC)::INTEGER AS rank, contributor, reports
    FROM counted
) WHERE rank <= 5
