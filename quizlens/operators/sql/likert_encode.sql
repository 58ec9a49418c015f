WITH a AS (SELECT answer FROM quiz_sheets UNION SELECT answer FROM survey_sheets)
SELECT answer,
       CAST(CASE lower(answer) WHEN 'strongly disagree' THEN 1 WHEN 'disagree' THEN 2
            WHEN 'agree' THEN 3 WHEN 'strongly agree' THEN 4 END AS INTEGER) AS likert_score
FROM a
