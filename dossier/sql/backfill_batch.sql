-- The first 200 missing reports in the fixed order.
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
)
SELECT version_id, contributor, analyst, date_published, company_id, country, headline, report_type, pages, doc_href FROM missing ORDER BY date_published DESC NULLS LAST, version_id ASC NULLS LAST, country ASC NULLS LAST, company_id ASC NULLS LAST, headline ASC NULLS LAST LIMIT 200
