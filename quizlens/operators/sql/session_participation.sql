WITH {responses},
t AS (SELECT player, session, session_name, bool_or(timepoint = 'pre') AS pre, bool_or(timepoint = 'post') AS post
      FROM r WHERE player IS NOT NULL GROUP BY ALL)
SELECT session, session_name, count(*) FILTER (WHERE pre AND post) AS both_tests,
       count(*) FILTER (WHERE pre AND NOT post) AS pre_only, count(*) FILTER (WHERE post AND NOT pre) AS post_only,
       round_even(100.0 * (count(*) FILTER (WHERE pre AND post)) / nullif(count(*) FILTER (WHERE pre), 0) * 100, 0) / 100 AS pct_completed,
       count(*) FILTER (WHERE NOT EXISTS (FROM t AS o WHERE o.player = t.player AND o.session::INT < t.session::INT)) AS newcomers,
       count(*) FILTER (WHERE EXISTS (FROM t AS o WHERE o.player = t.player AND o.session::INT > t.session::INT)) AS returning_later
FROM t GROUP BY session, session_name
