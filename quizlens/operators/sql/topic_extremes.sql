WITH {responses},
d AS (SELECT topic, round_even((100.0 * (count(*) FILTER (WHERE is_correct)) / count(*)) * 100, 0) / 100 + 0.0 AS pct_correct
  FROM r WHERE is_correct IS NOT NULL GROUP BY topic),
o AS (SELECT topic, pct_correct, row_number() OVER (ORDER BY pct_correct, topic) AS rk,
             count(*) OVER () AS total FROM d)
SELECT 'hardest' AS kind, CAST(rk AS INTEGER) AS position, topic, pct_correct FROM o WHERE rk <= 3
UNION ALL
SELECT 'easiest', CAST(rk - greatest(total - 3, 0) AS INTEGER), topic, pct_correct FROM o
WHERE rk > greatest(total - 3, 0)
