-- Four company columns.
SELECT company_key, bbg_code, isin, listing_country AS country FROM company_info
