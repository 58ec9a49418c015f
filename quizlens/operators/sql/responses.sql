-- Typed response table over both export layouts (CTE body, no WITH).
raw AS (
  SELECT file_name, row_no, exported_at, player, role, team, rmf_experience, question_number,
         question, correct_incorrect, score_points, current_total_score_points,
         answer_time_seconds, answer, intended_application, open_text_feedback,
         CAST(NULL AS VARCHAR) AS planned_change, TRUE AS has_verdict, 'quiz_sheets' AS source
  FROM quiz_sheets
  UNION ALL
  SELECT file_name, row_no, exported_at, player, NULL, NULL, NULL, question_number,
         question, NULL, NULL, current_total_score_points,
         answer_time_seconds, answer, intended_application, open_text_feedback,
         planned_change, FALSE, 'survey_sheets'
  FROM survey_sheets
),
typed AS (
  SELECT *,
    nullif(regexp_extract(lower(file_name), 'rmf([0-9]{2})', 1), '') AS sess,
    CASE WHEN contains(lower(file_name), 'pre') THEN 'pre'
         WHEN contains(lower(file_name), 'post') THEN 'post' END AS tp,
    CASE lower(answer) WHEN 'strongly disagree' THEN 1 WHEN 'disagree' THEN 2
         WHEN 'agree' THEN 3 WHEN 'strongly agree' THEN 4 END AS lk,
    CASE WHEN regexp_full_match(score_points, '[\t\n\x0B\f\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*')
         THEN TRY_CAST(regexp_replace(score_points, '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$', '', 'g') AS DOUBLE) END AS pts,
    CASE WHEN regexp_full_match(current_total_score_points, '[\t\n\x0B\f\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*')
         THEN TRY_CAST(regexp_replace(current_total_score_points, '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$', '', 'g') AS DOUBLE) END AS tot,
    CASE WHEN regexp_full_match(answer_time_seconds, '[\t\n\x0B\f\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*')
         THEN TRY_CAST(regexp_replace(answer_time_seconds, '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$', '', 'g') AS DOUBLE) END AS secs
  FROM raw
),
r AS (
  SELECT file_name, row_no, exported_at, player, role, team, rmf_experience AS experience,
    sess AS session, 'Training ' || sess AS session_name, tp AS timepoint,
    TRY_CAST(nullif(regexp_extract(question_number, '([0-9]+)', 1), '') AS BIGINT) AS question_number,
    CASE WHEN contains(lower(question), 'security categorization') THEN 'Security Categorization'
         WHEN contains(lower(question), 'rmf roles') THEN 'RMF Roles'
         WHEN contains(lower(question), 'fips 199') THEN 'FIPS‑199'
         WHEN contains(lower(question), 'system description') THEN 'System Description'
         ELSE 'Other' END AS topic,
    question, correct_incorrect AS verdict,
    CASE WHEN lk IS NOT NULL OR NOT has_verdict THEN NULL
         ELSE coalesce(lower(correct_incorrect) = 'correct', FALSE) END AS is_correct,
    CASE WHEN NOT isinf(pts) THEN pts END AS points,
    CASE WHEN NOT isinf(tot) THEN tot END AS total_points,
    CASE WHEN NOT isinf(secs) THEN secs END AS answer_time_sec,
    answer, CAST(lk AS INTEGER) AS likert_score, intended_application,
    open_text_feedback AS feedback, planned_change,
    has_verdict, source
  FROM typed
)
