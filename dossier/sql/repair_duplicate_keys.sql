-- The target with each repeated key reduced to its latest copy.
SELECT version_id, country, contributor, analyst, date_published, company_id, headline, report_type, pages, object_key, loaded_at
FROM reports
QUALIFY count(*) OVER (PARTITION BY country, version_id) = 1
    OR row_number() OVER (PARTITION BY country, version_id ORDER BY loaded_at DESC NULLS LAST,
        contributor DESC NULLS LAST, analyst DESC NULLS LAST, date_published DESC NULLS LAST, company_id DESC NULLS LAST,
        headline DESC NULLS LAST, report_type DESC NULLS LAST, pages DESC NULLS LAST, object_key DESC NULLS LAST) = 1
