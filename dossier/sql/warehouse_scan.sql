-- The whole target table, unfiltered.
SELECT version_id, country, contributor, analyst, date_published, company_id, headline, report_type, pages, object_key, loaded_at FROM reports
