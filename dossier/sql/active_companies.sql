-- Priced, non-financial companies without a placeholder ticker.
SELECT * FROM company_info WHERE price_active AND company_type = 'nonfin' AND ticker IS NOT NULL AND ticker NOT LIKE 'D_OLD%'
