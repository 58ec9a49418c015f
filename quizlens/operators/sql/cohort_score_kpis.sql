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
),
w AS (
  SELECT player, session, session_name,
    max(avg_answer_time_sec) FILTER (WHERE timepoint = 'post') AS avg_answer_time_sec_post,
    max(avg_answer_time_sec) FILTER (WHERE timepoint = 'pre') AS avg_answer_time_sec_pre,
    max(final_score) FILTER (WHERE timepoint = 'post') AS final_score_post,
    max(final_score) FILTER (WHERE timepoint = 'pre') AS final_score_pre,
    max(num_correct) FILTER (WHERE timepoint = 'post') AS num_correct_post,
    max(num_correct) FILTER (WHERE timepoint = 'pre') AS num_correct_pre,
    max(pct_correct) FILTER (WHERE timepoint = 'post') AS pct_correct_post,
    max(pct_correct) FILTER (WHERE timepoint = 'pre') AS pct_correct_pre,
    max(total_questions) FILTER (WHERE timepoint = 'post') AS total_questions_post,
    max(total_questions) FILTER (WHERE timepoint = 'pre') AS total_questions_pre
  FROM a GROUP BY player, session, session_name
),
k AS (SELECT 
    count(*) AS participants,
    round_even(avg(final_score_pre) * 100, 0) / 100 + 0.0 AS mean_before,
    round_even(avg(final_score_post) * 100, 0) / 100 + 0.0 AS mean_after,
    round_even((avg(final_score_post) - avg(final_score_pre)) * 100, 0) / 100 + 0.0 AS gain,
    round_even(100.0 * avg(CASE WHEN final_score_post - final_score_pre > 0 THEN 1 ELSE 0 END) * 100, 0) / 100 + 0.0 AS pct_improved,
    round_even(100.0 * avg(CASE WHEN final_score_pre >= 6000 THEN 1 ELSE 0 END) * 100, 0) / 100 + 0.0 AS pct_target_before,
    round_even(100.0 * avg(CASE WHEN final_score_post >= 6000 THEN 1 ELSE 0 END) * 100, 0) / 100 + 0.0 AS pct_target_after
  FROM w)
SELECT CAST(participants AS BIGINT) AS participants, mean_before, mean_after, gain, pct_improved FROM k
