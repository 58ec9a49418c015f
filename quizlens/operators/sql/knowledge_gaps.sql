WITH {responses},
q AS (SELECT question, 100.0 * (count(*) FILTER (WHERE is_correct)) / count(*) AS pct
  FROM r WHERE is_correct IS NOT NULL AND question IS NOT NULL GROUP BY question),
o AS (SELECT question, pct, row_number() OVER (ORDER BY pct, question) AS rk FROM q)
SELECT CAST(rk AS INTEGER) AS rank, question, round_even((pct) * 100, 0) / 100 + 0.0 AS pct_correct FROM o WHERE rk <= 5
