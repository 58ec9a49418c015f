WITH {responses},
a AS (
  SELECT player, session, session_name, timepoint,
         max(total_points) AS final_score,
         count(is_correct) AS total_questions,
         count(*) FILTER (WHERE is_correct) AS num_correct,
         round_even(100.0 * (count(*) FILTER (WHERE is_correct)) / nullif(count(is_correct), 0) * 100, 0) / 100 + 0.0 AS pct_correct,
         avg(answer_time_sec) AS avg_answer_time_sec
  FROM r WHERE player IS NOT NULL
  GROUP BY player, session, session_name, timepoint
)
SELECT player, session, session_name, timepoint, final_score, CAST(total_questions AS BIGINT) AS total_questions,
       CAST(num_correct AS BIGINT) AS num_correct, pct_correct, avg_answer_time_sec
FROM a
