-- Companies listed in five countries.
SELECT * FROM company_info WHERE listing_country IN ('India', 'Thailand', 'South Korea', 'Hong Kong', 'Vietnam')
