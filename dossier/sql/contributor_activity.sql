-- Reports and companies per broker, country and month.
SELECT regexp_replace(contributor, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS contributor, country, date_trunc('month', date_published)::DATE AS month,
    count(DISTINCT version_id) AS reports, count(DISTINCT CASE WHEN company_id <> -1 THEN company_id END) AS companies
FROM report_catalog
WHERE contributor IS NOT NULL AND country IS NOT NULL AND version_id IS NOT NULL AND date_published IS NOT NULL
GROUP BY 1, 2, 3
