WITH {responses},
tok AS (SELECT unnest(list_filter(regexp_split_to_array(regexp_replace(lower(feedback), '[^\p{L}\p{N}_\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+', '', 'g'), '[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+'), lambda x: x <> '' AND NOT list_contains(['a', 'an', 'and', 'as', 'at', 'be', 'been', 'by', 'could', 'for', 'from', 'in', 'is', 'it', 'its', 'of', 'on', 'per', 'should', 'that', 'the', 'these', 'this', 'those', 'to', 'was', 'were', 'will', 'with', 'would'], x))) AS word FROM r WHERE feedback IS NOT NULL),
wf AS (SELECT word, count(*) AS cnt FROM tok GROUP BY word),
o AS (SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word) AS rk FROM wf)
SELECT CAST(rk AS INTEGER) AS rank, word, CAST(cnt AS BIGINT) AS count FROM o WHERE rk <= 20
