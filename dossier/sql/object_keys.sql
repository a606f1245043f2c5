-- Catalog rows with object keys.
SELECT version_id, contributor, analyst, date_published, company_id, country, headline, report_type, pages, country || '/' || company_id || '/' || version_id || '.pdf' AS object_key FROM report_catalog
