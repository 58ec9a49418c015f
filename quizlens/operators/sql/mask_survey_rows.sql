WITH {responses}
SELECT file_name, row_no, question, answer, likert_score,
       CASE WHEN has_verdict THEN coalesce(lower(verdict) = 'correct', FALSE) END AS is_correct_raw,
       is_correct
FROM r
