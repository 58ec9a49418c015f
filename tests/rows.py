"""Small raw export tables built in tests."""

from pyspark.sql import types as T

QUIZ_COLUMNS = ["file_name", "row_no", "exported_at", "player", "role", "team",
                "rmf_experience", "question_number", "question", "correct_incorrect",
                "score_points", "current_total_score_points", "answer_time_seconds", "answer",
                "intended_application", "open_text_feedback"]
SURVEY_COLUMNS = ["file_name", "row_no", "exported_at", "player", "question_number",
                  "question", "current_total_score_points", "answer_time_seconds", "answer",
                  "intended_application", "open_text_feedback", "planned_change"]


def _schema(cols):
    fields = []
    for c in cols:
        t = T.LongType() if c == "row_no" else T.TimestampType() if c == "exported_at" \
            else T.StringType()
        fields.append(T.StructField(c, t))
    return T.StructType(fields)


def quiz_table(spark, rows):
    """rows: dicts with any subset of the quiz columns."""
    import datetime
    ts = datetime.datetime(2025, 1, 1)
    data = []
    for i, r in enumerate(rows, 1):
        d = {c: None for c in QUIZ_COLUMNS}
        d.update(row_no=i, exported_at=ts)
        d.update(r)
        data.append(tuple(d[c] for c in QUIZ_COLUMNS))
    return spark.createDataFrame(data, _schema(QUIZ_COLUMNS))


def survey_table(spark, rows):
    import datetime
    ts = datetime.datetime(2025, 1, 1)
    data = []
    for i, r in enumerate(rows, 1):
        d = {c: None for c in SURVEY_COLUMNS}
        d.update(row_no=i, exported_at=ts)
        d.update(r)
        data.append(tuple(d[c] for c in SURVEY_COLUMNS))
    return spark.createDataFrame(data, _schema(SURVEY_COLUMNS))
