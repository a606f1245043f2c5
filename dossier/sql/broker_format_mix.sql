-- Per broker, listed document links by format type and their share.
WITH dedup AS (SELECT * FROM listing QUALIFY row_number() OVER (PARTITION BY page_id, row_idx ORDER BY captured_at) = 1),
links AS (
    SELECT regexp_replace(contributor, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS contributor, coalesce(url_decode(replace(nullif(regexp_extract(regexp_extract(doc_href, '^[^#?]*\?([^#]*)', 1), '(?:^|&)formatType=([^&]+)', 1), ''), '+', ' ')), 'none') AS format FROM dedup WHERE contributor IS NOT NULL
),
per_format AS (SELECT contributor, format, count(*) AS links FROM links GROUP BY 1, 2),
totals AS (SELECT contributor, sum(links) AS total FROM per_format GROUP BY 1)
SELECT p.contributor, p.format, p.links, round(p.links * 100.0 / t.total, 2) AS share_pct
FROM per_format p JOIN totals t ON t.contributor = p.contributor
