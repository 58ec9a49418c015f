SELECT 'quiz_sheets' AS source, file_name, row_no, exported_at, player, role, team, rmf_experience,
       question_number, question, correct_incorrect, score_points, current_total_score_points,
       answer_time_seconds, answer, intended_application, open_text_feedback,
       CAST(NULL AS VARCHAR) AS planned_change
FROM quiz_sheets
UNION ALL
SELECT 'survey_sheets', file_name, row_no, exported_at, player, NULL, NULL, NULL,
       question_number, question, NULL, NULL, current_total_score_points,
       answer_time_seconds, answer, intended_application, open_text_feedback, planned_change
FROM survey_sheets
