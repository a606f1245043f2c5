-- Full links; document links get a trailing '#'.
SELECT page_id, row_idx, 'https://research.example.com' || company_href AS company_url, 'https://research.example.com' || doc_href || '#' AS doc_url FROM listing
