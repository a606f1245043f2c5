-- Faults of the id crosswalk.
WITH pairs AS (
    SELECT company_key, company_id, count(*) AS entries FROM company_map
    WHERE company_key IS NOT NULL AND company_id IS NOT NULL GROUP BY company_key, company_id
),
scored AS (
    SELECT p.*, EXISTS (SELECT 1 FROM company_info i WHERE i.company_key = p.company_key) AS has_company,
        count(*) OVER (PARTITION BY p.company_id) AS keys_for_id
    FROM pairs p
)
SELECT company_key, company_id, entries, has_company, keys_for_id::BIGINT AS keys_for_id,
    CASE WHEN NOT has_company THEN 'no_company' WHEN keys_for_id > 1 THEN 'shared_id' WHEN entries > 1 THEN 'repeated' ELSE 'ok' END AS problem
FROM scored
