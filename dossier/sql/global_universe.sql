-- Every active mapped company.
WITH active AS (SELECT * FROM company_info WHERE price_active AND company_type = 'nonfin' AND ticker IS NOT NULL AND ticker NOT LIKE 'D_OLD%')
SELECT m.company_id, m.company_key FROM company_map m JOIN active a ON a.company_key = m.company_key
