-- Listed companies that the crosswalk lacks, with the one company their name fits.
WITH named AS (
    SELECT TRY_CAST(url_decode(replace(nullif(regexp_extract(regexp_extract(company_href, '^[^#?]*\?([^#]*)', 1), '(?:^|&)companyId=([^&]+)', 1), ''), '+', ' ')) AS BIGINT) AS company_id,
           regexp_replace(company_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name,
           country, TRY_CAST(url_decode(replace(nullif(regexp_extract(regexp_extract(doc_href, '^[^#?]*\?([^#]*)', 1), '(?:^|&)versionId=([^&]+)', 1), ''), '+', ' ')) AS BIGINT) AS version_id
    FROM listing
),
unmapped AS (
    SELECT * FROM named n
    WHERE name <> '' AND company_id <> -1 AND NOT EXISTS (SELECT 1 FROM company_map m WHERE m.company_id = n.company_id)
),
free AS (
    SELECT company_key, lower(regexp_replace(regexp_replace(company_name, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS name
    FROM company_info i WHERE NOT EXISTS (SELECT 1 FROM company_map m WHERE m.company_key = i.company_key)
),
matched AS (
    SELECT u.company_id, count(DISTINCT f.company_key) AS matches, min(f.company_key) AS company_key
    FROM unmapped u JOIN free f ON f.name = lower(regexp_replace(u.name, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) GROUP BY ALL
)
SELECT u.company_id, min(u.name) AS listed_name, count(DISTINCT (u.country, u.version_id)) FILTER (u.version_id IS NOT NULL) AS reports,
       coalesce(any_value(m.matches), 0) AS matches, any_value(CASE WHEN m.matches = 1 THEN m.company_key END) AS company_key
FROM unmapped u LEFT JOIN matched m ON m.company_id = u.company_id GROUP BY u.company_id
