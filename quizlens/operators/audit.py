"""Data-quality audits of the raw exports, run before reporting."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlens.functions.expressions import parse_decimal
from quizlens.operators.responses import SOURCE_QUIZ, union_exports

_IGNORED = ("source", "file_name", "exported_at")


def response_quality_audit(quiz: DataFrame, survey: DataFrame) -> DataFrame:
    """Per (source, file): rows, null players/questions, junk numbers, bad verdicts, repeats.

    Two aggregation levels: first per (source, file, row_no), where all
    copies of a row meet, then per file.  The first level carries only
    counters, so the shuffle moves narrow rows.
    """
    u = union_exports(quiz, survey)
    verdict = F.lower(F.col("correct_incorrect"))
    bad_verdict = ((F.col("source") == SOURCE_QUIZ)
                   & (verdict.isNull() | ~verdict.isin("correct", "incorrect")))
    per_row = (u.groupBy("source", "file_name", "row_no")
               .agg(F.count(F.lit(1)).alias("_rows"),
                    F.count_if(F.col("player").isNull()).alias("_np"),
                    F.count_if(F.col("question").isNull()).alias("_nq"),
                    F.count_if(parse_decimal("current_total_score_points").isNull()).alias("_bt"),
                    F.count_if(parse_decimal("answer_time_seconds").isNull()).alias("_bs"),
                    F.count_if(bad_verdict).alias("_bv"),
                    F.min("exported_at").alias("_fe")))
    return (per_row.groupBy("source", "file_name")
            .agg(F.sum("_rows").alias("rows"),
                 F.sum("_np").alias("null_player"),
                 F.sum("_nq").alias("null_question"),
                 F.sum("_bt").alias("bad_total"),
                 F.sum("_bs").alias("bad_time"),
                 F.sum("_bv").alias("bad_verdict"),
                 (F.sum("_rows") - F.count(F.lit(1))).alias("repeated_rows"),
                 F.min("_fe").alias("first_exported_at"))
            .select("source", "file_name",
                    *[F.col(c).cast("bigint").alias(c) for c in (
                        "rows", "null_player", "null_question", "bad_total", "bad_time",
                        "bad_verdict", "repeated_rows")],
                    "first_exported_at"))


def duplicate_export_audit(quiz: DataFrame, survey: DataFrame) -> DataFrame:
    """Files whose multiset of rows equals another file's, ignoring name and export time.

    Each file gets a fingerprint that does not depend on the order of its rows: their number
    and the sums of four 64-bit hashes of each row.  Hashes skip nulls, so a mask of the null
    columns is hashed too.  Rows are read once and summed where they lie; only one row per
    file is shuffled.
    """
    u = union_exports(quiz, survey)
    content = [F.col(c) for c in u.columns if c not in _IGNORED]
    nulls = reduce(add, [F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(content)])
    hashes = {f"_h{k}": F.xxhash64(F.lit(k), *content, nulls) for k in range(4)}
    # The halves are summed apart, as sums of whole 64-bit values would overflow.
    sums = [F.sum(half).alias(f"{name}_{i}") for name in hashes
            for i, half in enumerate((F.col(name).bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(name, 32)))]
    files = (u.select("source", "file_name", *[h.alias(name) for name, h in hashes.items()])
             .groupBy("source", "file_name").agg(F.count("*").alias("rows"), *sums))
    alike = Window.partitionBy(*[c for c in files.columns if c != "file_name"])
    return (files.withColumn("copy_of", F.min("file_name").over(alike)).where("file_name != copy_of")
            .select("source", "file_name", "copy_of", "rows"))
