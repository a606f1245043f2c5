-- Ids from the company and document links.
SELECT page_id, row_idx, company_href, doc_href, TRY_CAST(url_decode(replace(nullif(regexp_extract(regexp_extract(company_href, '^[^#?]*\?([^#]*)', 1), '(?:^|&)companyId=([^&]+)', 1), ''), '+', ' ')) AS BIGINT) AS company_id, TRY_CAST(url_decode(replace(nullif(regexp_extract(regexp_extract(doc_href, '^[^#?]*\?([^#]*)', 1), '(?:^|&)versionId=([^&]+)', 1), ''), '+', ' ')) AS BIGINT) AS version_id FROM listing
