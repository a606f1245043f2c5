-- The tracking table after deleting the cleanup candidates.
WITH active AS (SELECT * FROM company_info WHERE price_active AND company_type = 'nonfin' AND ticker IS NOT NULL AND ticker NOT LIKE 'D_OLD%'),
universe AS (SELECT DISTINCT m.company_id FROM company_map m JOIN active a ON a.company_key = m.company_key),
candidates AS (
    SELECT company_id, count(*) AS rows FROM company_track t
    WHERE company_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM universe u WHERE u.company_id = t.company_id)
    GROUP BY company_id
)
SELECT company_id, added_on, source FROM company_track t WHERE NOT EXISTS (SELECT 1 FROM candidates c WHERE c.company_id = t.company_id)
