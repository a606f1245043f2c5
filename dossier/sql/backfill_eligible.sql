-- Catalog rows allowed into the backfill.
WITH eligible AS (
    SELECT * FROM report_catalog
    WHERE contributor IS NOT NULL AND version_id IS NOT NULL AND date_published IS NOT NULL
      AND contributor NOT IN ('Riverline Securities')
      AND version_id NOT IN (2000010929, 2000015481, 2000042319)
      AND date_published >= DATE '2024-01-01'
)
SELECT version_id, contributor, analyst, date_published, company_id, country, headline, report_type, pages, doc_href FROM eligible
