-- Contents held by two or more landed files.
SELECT sha256(content) AS sha256, count(*) AS files, max(length) AS length, min(path) AS first_path FROM payloads GROUP BY 1 HAVING count(*) >= 2
