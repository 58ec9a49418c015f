WITH q AS (SELECT question FROM quiz_sheets UNION SELECT question FROM survey_sheets)
SELECT question,
       CASE WHEN contains(lower(question), 'security categorization') THEN 'Security Categorization'
            WHEN contains(lower(question), 'rmf roles') THEN 'RMF Roles'
            WHEN contains(lower(question), 'fips 199') THEN 'FIPS‑199'
            WHEN contains(lower(question), 'system description') THEN 'System Description'
            ELSE 'Other' END AS topic
FROM q
