WITH {responses},
t AS (SELECT session, topic, timepoint,
        round_even(100.0 * (count(*) FILTER (WHERE is_correct)) / count(*) * 100, 0) / 100 + 0.0 AS pct
      FROM r WHERE is_correct IS NOT NULL GROUP BY session, topic, timepoint)
SELECT b.session, 'Training ' || b.session AS session_name, b.topic, b.pct AS pct_before,
       a.pct AS pct_after, round_even((a.pct - b.pct) * 100, 0) / 100 + 0.0 AS improvement
FROM t b JOIN t a ON a.session = b.session AND a.topic = b.topic
WHERE b.timepoint = 'pre' AND a.timepoint = 'post'
