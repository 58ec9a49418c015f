"""Count each response once and unite the spellings of participants and questions.

Exports are uploaded twice, rows are delivered twice, and people type their name and authors
their questions a little differently each time.  Reports that pair a participant's tests or
pool a question's answers need all of that undone first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlens.functions.expressions import classify_topic
from quizlens.operators.audit import duplicate_export_audit
from quizlens.operators.lookup import mark_known
from quizlens.operators.responses import SOURCE_QUIZ, SOURCE_SURVEY

ROW = ["file_name", "row_no"]


def player_group(player: Column) -> Column:
    """What all spellings of a participant share: lower case, no spaces around it."""
    return F.lower(F.trim(player))


def question_group(question: Column) -> Column:
    """What all wordings of a question share: lower case, plain hyphens, no white space."""
    return F.regexp_replace(F.translate(F.lower(question), "‐‑‒–—―", "-" * 6), r"\p{IsWhite_Space}+", "")


def without_copies(quiz: DataFrame, survey: DataFrame, copies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both raw tables without the files listed in ``copies`` and with one of each repeated row.

    Hashes of file name and row number tell which rows may have a repeat.  Only these few are
    shuffled whole.
    """
    row = F.when(F.col("file_name").isNotNull() & F.col("row_no").isNotNull(), F.xxhash64(*ROW))

    def once(raw: DataFrame, source: str) -> DataFrame:
        repeated = raw.groupBy(row.alias("row")).agg(F.count("*").alias("n")).where("n > 1").select("row")
        kept = raw.join(copies.where(F.col("source") == source).select("file_name"), "file_name", "left_anti")
        marked = mark_known(kept, "_repeated", row, repeated)
        return marked.where("NOT _repeated").select(*raw.columns).unionByName(
            marked.where("_repeated").select(*raw.columns).dropDuplicates(ROW))

    return once(quiz, SOURCE_QUIZ), once(survey, SOURCE_SURVEY)


def copied_files(quiz: DataFrame, survey: DataFrame) -> DataFrame:
    """``source`` and ``file_name`` of every export that repeats another one."""
    return duplicate_export_audit(quiz, survey).select("source", "file_name")


def main_spellings(r: DataFrame, column: str, group: Column) -> DataFrame:
    """Every spelling of ``column`` with its group's ``main`` one.

    That is the spelling on most rows, the least in code-point order among equals.  Rows are
    counted where they lie, so a spelling that a third of them share costs one row per task.
    """
    counts = r.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("rows"))
    # Never null, so that joining on it doesn't have the group worked out for every row before they are counted.
    named = counts.select(column, "rows", F.coalesce(group, F.lit("")).alias("together"))
    main = named.groupBy("together").agg(F.min(F.struct((-F.col("rows")).alias("rows"), F.col(column).alias("main")))["main"].alias("main"))
    return named.join(main, "together").select(column, "main", "rows")


def respell(r: DataFrame, players: DataFrame, questions: DataFrame) -> DataFrame:
    """Responses with the main spelling of each player and question, and the topic of the new question.

    The maps come from :func:`main_spellings`.  Only rows with a spelling that changes are
    looked up; the others stay where they are.
    """
    columns = r.columns
    changed = {column: known.where(F.col(column) != F.col("main")).select(column, F.col("main").alias("_main"))
               for column, known in (("question", questions), ("player", players))}
    for column, known in changed.items():
        r = mark_known(r, f"_new_{column}", F.xxhash64(column), known.select(F.xxhash64(column)))
    moved = r.where("_new_question OR _new_player").select(*columns)
    for column, known in changed.items():
        moved = moved.join(known, column, "left").withColumn(column, F.coalesce("_main", column)).drop("_main")
    r = r.where("NOT (_new_question OR _new_player)").select(*columns).unionByName(moved)
    if "topic" in columns:
        r = r.withColumn("topic", classify_topic(F.col("question")))
    return r.select(*columns)
