"""Live per-attempt scores and top words while response rows stream in.

Both jobs are streaming aggregations in update mode: Spark keeps the
per-key aggregate state in the checkpoint's state store (partial sums and
maxima, so state is one row per attempt or word, not per response), and each
micro-batch writes only the keys it changed.  Reading the current result
takes each key's newest value.  Restarting with the same checkpoint resumes
from the last committed offsets and state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quizlens import config
from quizlens.operators import responses as R
from quizlens.operators import scores as S
from quizlens.operators import text as T
from quizlens.schema import ATTEMPT_KEYS
from quizlens.streaming.batches import batch_writer, read_current

# Snapshot the newest value per key every this many micro-batches.
COMPACT_EVERY = 20

ATTEMPT_SCHEMA = ("player string, session string, session_name string, timepoint string, "
                  "final_score double, total_questions bigint, num_correct bigint, "
                  "pct_correct double, avg_answer_time_sec double")
WORD_SCHEMA = "word string, count bigint"


def _start(agg: DataFrame, out: str, available_now: bool, keys: list[str], schema: str,
           compact_every: int) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("update")
              .option("checkpointLocation", f"{out}/_checkpoint")
              .foreachBatch(batch_writer(f"{out}/updates", "rows", keys, compact_every,
                                         schema)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_live_attempt_scores(quiz_stream: DataFrame, survey_stream: DataFrame, out: str,
                              available_now: bool = True,
                              compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start keeping attempt scores current under ``out``."""
    r = R.conform_responses(quiz_stream, survey_stream)
    return _start(S.attempt_summary(r), out, available_now, list(ATTEMPT_KEYS),
                  ATTEMPT_SCHEMA, compact_every)


def current_attempt_scores(spark: SparkSession, out: str) -> DataFrame:
    """The attempt scores as of the last committed micro-batch."""
    current = read_current(spark, f"{out}/updates", "rows", ATTEMPT_SCHEMA,
                           list(ATTEMPT_KEYS))
    return current.select(*S.ATTEMPT_COLUMNS)


def start_live_word_counts(quiz_stream: DataFrame, survey_stream: DataFrame, out: str,
                           available_now: bool = True,
                           compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start keeping feedback word counts current under ``out``."""
    r = R.conform_responses(quiz_stream, survey_stream)
    return _start(T.word_frequency(r), out, available_now, ["word"], WORD_SCHEMA,
                  compact_every)


def current_top_words(spark: SparkSession, out: str, n: int = config.TOP_WORDS_N) -> DataFrame:
    """Top words as of the last committed micro-batch."""
    current = read_current(spark, f"{out}/updates", "rows", WORD_SCHEMA, ["word"])
    counts = current.select("word", F.col("count").cast("bigint"))
    return T.top_words(counts, n)
