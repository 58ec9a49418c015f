WITH names AS (SELECT file_name FROM quiz_sheets UNION SELECT file_name FROM survey_sheets)
SELECT file_name,
       nullif(regexp_extract(lower(file_name), 'rmf([0-9]{2})', 1), '') AS session,
       'Training ' || nullif(regexp_extract(lower(file_name), 'rmf([0-9]{2})', 1), '') AS session_name,
       CASE WHEN contains(lower(file_name), 'pre') THEN 'pre'
            WHEN contains(lower(file_name), 'post') THEN 'post' END AS timepoint
FROM names
