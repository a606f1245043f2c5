-- Catalog against target by (country, version_id).
WITH both_sides AS (
    SELECT country, version_id, contributor, analyst, date_published, company_id, headline, report_type, pages, 1 AS c, 0 AS t FROM report_catalog
    UNION ALL
    SELECT country, version_id, contributor, analyst, date_published, company_id, headline, report_type, pages, 0, 1 FROM reports
),
per_fields AS (
    SELECT country, version_id, contributor, analyst, date_published, company_id, headline, report_type, pages, sum(c) AS c, sum(t) AS t
    FROM both_sides WHERE country IS NOT NULL AND version_id IS NOT NULL GROUP BY ALL
),
per_key AS (
    SELECT country, version_id, sum(c) AS catalog_rows, sum(t) AS target_rows, bool_or(c > 0 AND t > 0) AS same
    FROM per_fields GROUP BY country, version_id
)
SELECT country, version_id,
    CASE WHEN catalog_rows > 0 AND target_rows > 0 THEN 'both' WHEN catalog_rows > 0 THEN 'catalog_only' ELSE 'target_only' END AS side,
    CASE WHEN catalog_rows > 0 AND target_rows > 0 THEN same END AS same_fields,
    catalog_rows::BIGINT AS catalog_rows, target_rows::BIGINT AS target_rows
FROM per_key
