-- Headlines without spaces and Windows-forbidden characters.
SELECT version_id, headline, regexp_replace(headline, '[ <>:"/\\|?*]', '', 'g') AS safe_title FROM report_catalog
