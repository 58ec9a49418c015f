WITH {responses},
ft AS (SELECT player, session, session_name, timepoint,
   arg_min(intended_application, (file_name, row_no)) FILTER (WHERE intended_application IS NOT NULL) AS intended_application,
   arg_min(feedback, (file_name, row_no)) FILTER (WHERE feedback IS NOT NULL) AS feedback
  FROM r WHERE player IS NOT NULL GROUP BY player, session, session_name, timepoint)
SELECT player, session, session_name, timepoint, intended_application, feedback FROM ft
