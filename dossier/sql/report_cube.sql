-- Loaded reports by country, broker and publication month with every subtotal.
WITH cube AS (
    SELECT country, contributor, date_trunc('month', date_published)::DATE AS month, version_id, company_id, country AS own FROM reports
)
SELECT country, contributor, month, grouping(country) = 1 AS all_countries, grouping(contributor) = 1 AS all_contributors,
       grouping(month) = 1 AS all_months, count(DISTINCT (own, version_id)) AS reports,
       count(DISTINCT CASE WHEN company_id <> -1 THEN company_id END) AS companies,
       count(DISTINCT (own, version_id)) / (SELECT count(DISTINCT (own, version_id))::DOUBLE FROM cube) AS share
FROM cube GROUP BY CUBE (country, contributor, month)
