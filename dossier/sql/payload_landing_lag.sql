-- Days from publication to the first landed file, per country and broker.
WITH named AS (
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
first_landed AS (SELECT version_id, min(modificationTime) AS first_landed FROM files WHERE version_id IS NOT NULL GROUP BY 1),
reports_ AS (
    SELECT country, contributor, version_id, min(date_published) AS date_published FROM report_catalog
    WHERE contributor IS NOT NULL AND country IS NOT NULL AND version_id IS NOT NULL AND date_published IS NOT NULL
    GROUP BY 1, 2, 3
),
lags AS (
    SELECT r.country, r.contributor, (CAST(f.first_landed AT TIME ZONE 'UTC' AS DATE) - r.date_published) AS lag
    FROM reports_ r JOIN first_landed f ON f.version_id = r.version_id
)
SELECT country, contributor, count(*) AS landed_reports, min(lag)::INTEGER AS min_lag_days,
    round(avg(lag), 2) AS avg_lag_days, max(lag)::INTEGER AS max_lag_days
FROM lags GROUP BY 1, 2
