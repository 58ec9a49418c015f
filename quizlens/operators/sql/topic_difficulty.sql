WITH {responses},
d AS (SELECT topic, round_even((100.0 * (count(*) FILTER (WHERE is_correct)) / count(*)) * 100, 0) / 100 + 0.0 AS pct_correct
  FROM r WHERE is_correct IS NOT NULL GROUP BY topic)
SELECT topic, pct_correct, CAST(row_number() OVER (ORDER BY pct_correct, topic) AS INTEGER) AS rank FROM d
