-- Share of each saved list's companies with a loaded report, per publication month.
WITH members AS (SELECT DISTINCT list_id, company_id FROM watchlist WHERE list_id IS NOT NULL AND company_id IS NOT NULL),
sizes AS (SELECT list_id, count(*) AS members FROM members GROUP BY list_id),
months AS (
    SELECT DISTINCT company_id, date_trunc('month', date_published)::DATE AS month FROM reports
    WHERE company_id IS NOT NULL AND date_published IS NOT NULL
),
covered AS (
    SELECT m.list_id, mo.month, count(*) AS covered FROM members m JOIN months mo ON mo.company_id = m.company_id
    GROUP BY m.list_id, mo.month
)
SELECT c.list_id, c.month, s.members, c.covered, round(c.covered * 100.0 / s.members, 2) AS covered_pct
FROM covered c JOIN sizes s ON s.list_id = c.list_id
