-- Page status: explicit empty result, closed grid table, or unreadable.
SELECT page_id, country, page_no,
    CASE WHEN regexp_matches(html, '<td[^>]*\scolspan\s*=\s*[\"'']?16[\"'']?[\s>/]') THEN 'empty'
         WHEN regexp_matches(html, '(?s)<table[^>]*\sid\s*=\s*[\"'']?research_results_grid[\"'']?[\s>/].*</table>') THEN 'results'
         ELSE 'unreadable' END AS status
FROM result_pages
