-- Periods in which each broker kept publishing on a company, with pauses of up to 180 days.
WITH covered AS (
    SELECT DISTINCT contributor, company_id, date_published, version_id FROM report_catalog
    WHERE date_published IS NOT NULL AND company_id <> -1
      AND regexp_replace(contributor, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g') <> ''
),
marked AS (
    SELECT *, coalesce(date_published - lag(date_published) OVER pair > 180, true)::INT AS is_first FROM covered
    WINDOW pair AS (PARTITION BY contributor, company_id ORDER BY date_published, version_id)
),
numbered AS (
    SELECT *, sum(is_first) OVER (PARTITION BY contributor, company_id ORDER BY date_published, version_id) AS spell FROM marked
)
SELECT contributor, company_id, min(date_published) AS started, max(date_published) AS last_report,
       count(DISTINCT version_id) AS reports,
       (SELECT max(date_published) FROM covered) - max(date_published) <= 180 AS active
FROM numbered GROUP BY contributor, company_id, spell
