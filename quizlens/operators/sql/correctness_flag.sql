SELECT 'quiz_sheets' AS source, file_name, row_no, correct_incorrect AS verdict,
       coalesce(lower(correct_incorrect) = 'correct', FALSE) AS is_correct
FROM quiz_sheets
UNION ALL
SELECT 'survey_sheets', file_name, row_no, NULL, CAST(NULL AS BOOLEAN) FROM survey_sheets
