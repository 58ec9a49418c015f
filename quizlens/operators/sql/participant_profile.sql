WITH {responses},
pa AS (SELECT player, session, session_name, timepoint, max(total_points) AS final_score,
  avg(likert_score) FILTER (WHERE coalesce(contains(lower(question), lower('role')), FALSE)) AS role_clarity,
  avg(likert_score) FILTER (WHERE coalesce(contains(lower(question), lower('confidence')) OR contains(lower(question), lower('map security')) OR contains(lower(question), lower('rmf roles')) OR contains(lower(question), lower('system description')), FALSE)) AS confidence,
  avg(likert_score) FILTER (WHERE coalesce(contains(lower(question), lower('improve')), FALSE)) AS practical,
  avg(likert_score) FILTER (WHERE coalesce(contains(lower(question), lower('useful')), FALSE)) AS usefulness,
  avg(likert_score) FILTER (WHERE coalesce(contains(lower(question), lower('learned something new')), FALSE)) AS new_learning,
  avg(likert_score) FILTER (WHERE coalesce(contains(lower(question), lower('recommend')), FALSE)) AS recommendation,
   arg_min(intended_application, (file_name, row_no)) FILTER (WHERE intended_application IS NOT NULL) AS intended_application,
   arg_min(feedback, (file_name, row_no)) FILTER (WHERE feedback IS NOT NULL) AS feedback
  FROM r WHERE player IS NOT NULL GROUP BY player, session, session_name, timepoint)
SELECT player, session, session_name,
  max(final_score) FILTER (WHERE timepoint = 'post') AS final_score_post,
  max(final_score) FILTER (WHERE timepoint = 'pre') AS final_score_pre,
  max(role_clarity) FILTER (WHERE timepoint = 'post') AS role_clarity_post,
  max(role_clarity) FILTER (WHERE timepoint = 'pre') AS role_clarity_pre,
  max(confidence) FILTER (WHERE timepoint = 'post') AS confidence_post,
  max(confidence) FILTER (WHERE timepoint = 'pre') AS confidence_pre,
  max(practical) FILTER (WHERE timepoint = 'post') AS practical_post,
  max(practical) FILTER (WHERE timepoint = 'pre') AS practical_pre,
  max(usefulness) FILTER (WHERE timepoint = 'post') AS usefulness_post,
  max(usefulness) FILTER (WHERE timepoint = 'pre') AS usefulness_pre,
  max(new_learning) FILTER (WHERE timepoint = 'post') AS new_learning_post,
  max(new_learning) FILTER (WHERE timepoint = 'pre') AS new_learning_pre,
  max(recommendation) FILTER (WHERE timepoint = 'post') AS recommendation_post,
  max(recommendation) FILTER (WHERE timepoint = 'pre') AS recommendation_pre,
  max(intended_application) FILTER (WHERE timepoint = 'post') AS intended_application_post,
  max(intended_application) FILTER (WHERE timepoint = 'pre') AS intended_application_pre,
  max(feedback) FILTER (WHERE timepoint = 'post') AS feedback_post,
  max(feedback) FILTER (WHERE timepoint = 'pre') AS feedback_pre
FROM pa GROUP BY player, session, session_name
