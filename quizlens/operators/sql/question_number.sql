WITH labels AS (SELECT question_number AS label FROM quiz_sheets
                UNION SELECT question_number FROM survey_sheets)
SELECT label, TRY_CAST(nullif(regexp_extract(label, '([0-9]+)', 1), '') AS BIGINT) AS number
FROM labels
