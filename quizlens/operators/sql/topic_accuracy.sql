WITH {responses}
SELECT topic, timepoint,
  round_even((100.0 * (count(*) FILTER (WHERE is_correct)) / nullif(count(is_correct), 0)) * 100, 0) / 100 + 0.0 AS pct_correct
FROM r GROUP BY topic, timepoint
