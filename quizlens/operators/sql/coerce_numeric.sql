WITH {responses}
SELECT file_name, row_no, points, total_points, answer_time_sec FROM r
