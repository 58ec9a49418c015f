WITH {responses}
SELECT file_name, row_no, list_filter(regexp_split_to_array(regexp_replace(lower(feedback), '[^\p{L}\p{N}_\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+', '', 'g'), '[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+'), lambda x: x <> '' AND NOT list_contains(['a', 'an', 'and', 'as', 'at', 'be', 'been', 'by', 'could', 'for', 'from', 'in', 'is', 'it', 'its', 'of', 'on', 'per', 'should', 'that', 'the', 'these', 'this', 'those', 'to', 'was', 'were', 'will', 'with', 'would'], x)) AS words
FROM r WHERE feedback IS NOT NULL
