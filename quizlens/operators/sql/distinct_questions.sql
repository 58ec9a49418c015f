WITH {responses}
SELECT DISTINCT question FROM r WHERE question IS NOT NULL
