-- Grid rows of three countries.
SELECT page_id, run_id, country, page_no, row_idx, captured_at, contributor, analyst, date_text, company_text, company_href, headline, report_type, pages_text, doc_href FROM listing WHERE country IN ('India', 'Thailand', 'South Korea')
