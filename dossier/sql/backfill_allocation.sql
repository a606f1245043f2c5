-- The backfill's 200 slots, dealt to the countries in turn.
WITH eligible AS (
    SELECT * FROM report_catalog
    WHERE contributor IS NOT NULL AND version_id IS NOT NULL AND date_published IS NOT NULL
      AND contributor NOT IN ('Riverline Securities')
      AND version_id NOT IN (2000010929, 2000015481, 2000042319)
      AND date_published >= DATE '2024-01-01'
),
cov AS (
    SELECT DISTINCT m.company_id, i.listing_country AS country
    FROM company_map m JOIN company_info i ON i.company_key = m.company_key
    WHERE m.company_id IS NOT NULL AND i.listing_country IS NOT NULL
),
missing AS (
    SELECT DISTINCT e.* FROM eligible e
    WHERE e.company_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM reports r WHERE r.company_id = e.company_id AND r.version_id = e.version_id)
      AND (e.company_id = -1 OR EXISTS (SELECT 1 FROM cov c WHERE c.company_id = e.company_id AND c.country = e.country))
),
gaps AS (
    SELECT * FROM missing
    QUALIFY row_number() OVER (PARTITION BY country, version_id ORDER BY date_published DESC, company_id NULLS LAST, headline NULLS LAST) = 1
),
dealt AS (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY date_published DESC, version_id, company_id NULLS LAST, headline NULLS LAST) AS round,
           count(*) OVER (PARTITION BY country) AS country_gaps
    FROM gaps
)
SELECT row_number() OVER (ORDER BY round, date_published DESC, version_id, country, company_id NULLS LAST, headline NULLS LAST) AS slot,
       round, country, version_id, company_id, date_published, country_gaps
FROM dealt QUALIFY slot <= 200
