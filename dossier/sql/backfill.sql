-- Reports the backfill stores.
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
named AS (
    SELECT path, modificationTime, length, content, name,
        CASE WHEN contains(name, '.') THEN regexp_extract(name, '^(.*)\.[^.]*$', 1) ELSE name END AS stem,
        CASE WHEN contains(name, '.') THEN regexp_extract(name, '\.([^.]*)$', 1) END AS extension
    FROM (SELECT *, regexp_extract(path, '([^/]*)$', 1) AS name FROM payloads)
),
files AS (
    SELECT *, CASE WHEN regexp_matches(stem, '^[0-9]+$') THEN TRY_CAST(stem AS BIGINT) END AS version_id,
        CASE WHEN extension = 'pdf' THEN 1 WHEN extension IN ('docx', 'xlsx') THEN 2 ELSE 3 END AS kind
    FROM named WHERE extension IN ('pdf', 'html', 'htm', 'docx', 'xlsx')
),
choice AS (
    SELECT version_id, path, length, kind,
        CASE kind WHEN 1 THEN 'ready' WHEN 2 THEN 'needs_conversion' ELSE 'rejected' END AS status
    FROM files WHERE version_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY version_id ORDER BY kind, modificationTime DESC, path DESC) = 1
),
batch AS (SELECT * FROM missing ORDER BY date_published DESC NULLS LAST, version_id ASC NULLS LAST, country ASC NULLS LAST, company_id ASC NULLS LAST, headline ASC NULLS LAST LIMIT 200),
firsts AS (SELECT * FROM batch QUALIFY row_number() OVER (PARTITION BY country, version_id ORDER BY date_published DESC NULLS LAST, version_id ASC NULLS LAST, country ASC NULLS LAST, company_id ASC NULLS LAST, headline ASC NULLS LAST) = 1)
SELECT f.country, f.version_id, f.contributor, f.analyst, f.date_published, f.company_id, f.headline, f.report_type, f.pages,
    f.country || '/' || f.company_id || '/' || f.version_id || '.pdf' AS object_key
FROM firsts f JOIN choice ch ON ch.version_id = f.version_id WHERE ch.status = 'ready'
