-- Grid rows not from the blocked broker.
SELECT page_id, run_id, country, page_no, row_idx, captured_at, contributor, analyst, date_text, company_text, company_href, headline, report_type, pages_text, doc_href FROM listing WHERE coalesce(regexp_replace(contributor, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') NOT IN ('Lotusgate Capital'), true)
