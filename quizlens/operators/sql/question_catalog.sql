WITH {responses},
d AS (SELECT DISTINCT question FROM r WHERE question IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY lower(question), question) AS INTEGER) AS n, question FROM d
