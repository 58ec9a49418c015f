WITH {responses},
t AS (SELECT topic, timepoint,
  round_even((100.0 * (count(*) FILTER (WHERE is_correct)) / nullif(count(is_correct), 0)) * 100, 0) / 100 + 0.0 AS pct
  FROM r GROUP BY topic, timepoint)
SELECT b.topic, b.pct AS pct_before, a.pct AS pct_after, round_even((a.pct - b.pct) * 100, 0) / 100 + 0.0 AS improvement
FROM t b JOIN t a ON a.topic = b.topic AND b.timepoint = 'pre' AND a.timepoint = 'post'
