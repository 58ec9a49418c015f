WITH {responses},
d AS (SELECT DISTINCT question FROM r WHERE question IS NOT NULL),
c AS (SELECT CAST(row_number() OVER (ORDER BY lower(question), question) AS INTEGER) AS n, question FROM d)
SELECT n, question, lpad(CAST(n AS VARCHAR), CAST(greatest(3, length(CAST(n AS VARCHAR))) AS INTEGER), '0') || ': ' || question AS line FROM c
