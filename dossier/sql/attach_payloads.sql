-- Each catalog key with its chosen file.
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
)
SELECT k.country, k.version_id, coalesce(ch.status, 'missing') AS status, ch.path, ch.length FROM (SELECT DISTINCT country, version_id FROM report_catalog WHERE version_id IS NOT NULL) k LEFT JOIN choice ch ON ch.version_id = k.version_id
