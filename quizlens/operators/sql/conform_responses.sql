WITH {responses}
SELECT file_name, row_no, exported_at, player, role, team, experience, session, session_name,
       timepoint, question_number, topic, question, verdict, is_correct, points, total_points,
       answer_time_sec, answer, likert_score, intended_application, feedback, planned_change
FROM r
