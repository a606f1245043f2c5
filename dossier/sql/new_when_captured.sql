-- Each captured row with the copy of its report that was loaded last before the capture.
WITH captured AS (
    SELECT DISTINCT page_id, row_idx, country, captured_at,
           TRY_CAST(url_decode(replace(nullif(regexp_extract(regexp_extract(doc_href, '^[^#?]*\?([^#]*)', 1), '(?:^|&)versionId=([^&]+)', 1), ''), '+', ' ')) AS BIGINT) AS version_id
    FROM listing
)
SELECT c.page_id, c.row_idx, c.country, c.version_id, c.captured_at, r.loaded_at IS NULL AS is_new, r.loaded_at, r.headline AS held_headline
FROM captured c LEFT JOIN reports r
  ON r.country = c.country AND r.version_id = c.version_id AND r.loaded_at < c.captured_at
WHERE c.version_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.page_id, c.row_idx ORDER BY r.loaded_at DESC NULLS LAST, r.headline DESC NULLS LAST) = 1
