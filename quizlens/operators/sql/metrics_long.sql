WITH {responses},
t AS (SELECT topic, timepoint,
  round_even((100.0 * (count(*) FILTER (WHERE is_correct)) / nullif(count(is_correct), 0)) * 100, 0) / 100 + 0.0 AS pct
  FROM r GROUP BY topic, timepoint),
i AS (SELECT b.topic, b.pct AS pb, a.pct AS pa, round_even((a.pct - b.pct) * 100, 0) / 100 + 0.0 AS imp
      FROM t b JOIN t a ON a.topic = b.topic AND b.timepoint = 'pre' AND a.timepoint = 'post')
SELECT topic, 1 AS position, 'Knowledge percentage correct – ' || topic || ' before training' AS metric, pb AS value FROM i
UNION ALL SELECT topic, 2, 'Knowledge percentage correct – ' || topic || ' after training', pa FROM i
UNION ALL SELECT topic, 3, 'Knowledge improvement – ' || topic, imp FROM i
