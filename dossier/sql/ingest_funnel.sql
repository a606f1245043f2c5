-- Rows per country, capture day and load outcome.
WITH dedup AS (SELECT * FROM listing QUALIFY row_number() OVER (PARTITION BY page_id, row_idx ORDER BY captured_at) = 1),
typed AS (
    SELECT page_id, run_id, page_no, row_idx, captured_at, country,
        regexp_replace(contributor, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS contributor,
        regexp_replace(analyst, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS analyst,
        coalesce(CAST(try_strptime(regexp_replace(regexp_replace(split_part(date_text, chr(10), 1), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '%b %d, %Y %I:%M %p') AS DATE), DATE '2025-05-31') AS date_published,
        CAST(try_strptime(regexp_replace(regexp_replace(split_part(date_text, chr(10), 1), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '%b %d, %Y %I:%M %p') AS DATE) IS NULL AS date_defaulted,
        CASE WHEN company_text IS NULL OR regexp_replace(company_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' THEN -1::BIGINT
             ELSE TRY_CAST(url_decode(replace(nullif(regexp_extract(regexp_extract(company_href, '^[^#?]*\?([^#]*)', 1), '(?:^|&)companyId=([^&]+)', 1), ''), '+', ' ')) AS BIGINT) END AS company_id,
        regexp_replace(headline, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS headline,
        regexp_replace(report_type, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS report_type,
        CASE WHEN regexp_matches(regexp_replace(pages_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(pages_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END AS pages,
        TRY_CAST(url_decode(replace(nullif(regexp_extract(regexp_extract(doc_href, '^[^#?]*\?([^#]*)', 1), '(?:^|&)versionId=([^&]+)', 1), ''), '+', ' ')) AS BIGINT) AS version_id,
        doc_href
    FROM dedup
),
projected AS (
    SELECT *, country || '/' || company_id || '/' || version_id || '.pdf' AS object_key FROM typed
),
cov AS (
    SELECT DISTINCT m.company_id, i.listing_country AS country
    FROM company_map m JOIN company_info i ON i.company_key = m.company_key
    WHERE m.company_id IS NOT NULL AND i.listing_country IS NOT NULL
),
loaded AS (SELECT DISTINCT country, version_id FROM reports WHERE country IS NOT NULL AND version_id IS NOT NULL),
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
flagged AS (
    SELECT t.*, CASE
            WHEN NOT coalesce(t.country IN ('India', 'China', 'South Korea', 'Hong Kong', 'Taiwan', 'Thailand', 'Singapore', 'Indonesia', 'Malaysia', 'Vietnam', 'Philippines'), false) THEN 'country_not_requested'
            WHEN NOT coalesce(t.date_published BETWEEN DATE '2025-05-31' - INTERVAL 150 DAY AND DATE '2025-05-31', false) THEN 'out_of_window'
            WHEN coalesce(t.contributor IN ('Lotusgate Capital'), false) THEN 'blocked_contributor'
            WHEN t.company_id IS NULL THEN 'no_company_id'
            WHEN NOT (t.company_id = -1 OR c.company_id IS NOT NULL) THEN 'not_in_universe'
            WHEN NOT coalesce(contains(t.doc_href, 'formatType=4&'), false) THEN 'not_pdf'
            WHEN NOT coalesce(t.pages >= 1, false) THEN 'bad_page_count'
            WHEN t.version_id IS NULL THEN 'no_version_id'
            WHEN l.version_id IS NOT NULL THEN 'already_loaded'
        END AS reason
    FROM projected t
    LEFT JOIN cov c ON c.company_id = t.company_id AND c.country = t.country
    LEFT JOIN loaded l ON l.country = t.country AND l.version_id = t.version_id
),
ranked AS (
    SELECT * REPLACE (CASE WHEN reason IS NULL AND row_number() OVER (
        PARTITION BY country, version_id, reason IS NULL ORDER BY captured_at, page_no, row_idx, page_id) > 1
        THEN 'repeat_sighting' ELSE reason END AS reason)
    FROM flagged
),
evaluated AS (
    SELECT r.* REPLACE (coalesce(r.reason, CASE WHEN ch.status IS NULL THEN 'payload_missing'
        WHEN ch.status = 'rejected' THEN 'payload_rejected' WHEN ch.status = 'needs_conversion' THEN 'needs_conversion' END) AS reason)
    FROM ranked r LEFT JOIN choice ch ON ch.version_id = r.version_id
)
SELECT country, CAST(captured_at AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(reason, 'accepted') AS outcome, count(*) AS rows
FROM evaluated GROUP BY 1, 2, 3
