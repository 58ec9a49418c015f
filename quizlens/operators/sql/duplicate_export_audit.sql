WITH raw0 AS (
  SELECT 'quiz_sheets' AS source, file_name, row_no, player, role, team, rmf_experience, question_number,
         question, correct_incorrect, score_points, current_total_score_points,
         answer_time_seconds, answer, intended_application, open_text_feedback,
         CAST(NULL AS VARCHAR) AS planned_change
  FROM quiz_sheets
  UNION ALL
  SELECT 'survey_sheets', file_name, row_no, player, NULL, NULL, NULL, question_number,
         question, NULL, NULL, current_total_score_points,
         answer_time_seconds, answer, intended_application, open_text_feedback, planned_change
  FROM survey_sheets
),
f AS (SELECT source, file_name, count(*) AS rows,
             list_sort(list(to_json(struct_pack(row_no, player, role, team, rmf_experience, question_number,
                   question, correct_incorrect, score_points, current_total_score_points,
                   answer_time_seconds, answer, intended_application, open_text_feedback, planned_change))::VARCHAR)) AS content
      FROM raw0 GROUP BY source, file_name),
g AS (SELECT source, file_name, rows, min(file_name) OVER (PARTITION BY source, content) AS copy_of FROM f)
SELECT source, file_name, copy_of, CAST(rows AS BIGINT) AS rows FROM g WHERE file_name <> copy_of
