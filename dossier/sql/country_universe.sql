-- Active mapped companies of India.
WITH active AS (SELECT * FROM company_info WHERE price_active AND company_type = 'nonfin' AND ticker IS NOT NULL AND ticker NOT LIKE 'D_OLD%')
SELECT a.ticker, m.company_id FROM company_map m JOIN active a ON a.company_key = m.company_key WHERE a.listing_country = 'India'
