"""Each corpus operator applied to the tables of a folder with production parameters.

A query takes ``(spark, folder)``, reads whole tables, and reduces long results such as
token ids and spans to counts and digests that are easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.llm.bpe import bpe
from quizlens.llm.chats import format_chats
from quizlens.llm.common import whole
from quizlens.llm.filter_audit import audit_filters, mark_documents
from quizlens.llm.html_text import extractor
from quizlens.llm.language import identify_languages
from quizlens.llm.licences import scan_licences
from quizlens.llm.line_dedup import remove_repeated_passages
from quizlens.llm.mixing import plan_mix
from quizlens.llm.quality import judge_quality
from quizlens.llm.secrets import scan_versions
from quizlens.llm.similar_texts import similar_documents
from quizlens.sinks.storage import new_run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text in UTF-8."""
    return F.sha2(text, 256)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, next to its source's size and target."""
    plan = plan_mix(_table(spark, folder, "documents"))
    return plan.select("doc.doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), "copies")


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training text of every logged conversation that no longer one repeats."""
    return format_chats(_table(spark, folder, "conversations"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the basic kinds, their digest, and all spans."""
    base = ("assign", "access", "hex")
    found = scan_versions(_table(spark, folder, "documents"), new_run_folder(spark, "secret-ledger"),
                          path_column="doc_id")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("path").alias("doc_id"), *map(count, base),
                        _digest(listed(F.filter("spans", lambda s: s["kind"].isin(*base)))).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def token_digests(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text they decode to.

    The vocabulary defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    coder = bpe(spark, vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = _table(spark, folder, "documents").select("doc_id", coder.round_trip(F.col("text")).alias("done"))
    return tokens.select("doc_id", F.size("done.ids").cast("long").alias("n_tokens"),
                         _digest(F.array_join("done.ids", ",")).alias("ids_sha256"),
                         _digest(F.col("done.text")).alias("decoded_sha256"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages of whole lines that an earlier document has."""
    return remove_repeated_passages(_table(spark, folder, "documents")).select("doc.doc_id", "n_removed", "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    text = extractor(spark)(F.col("html"))
    return (_table(spark, folder, "pages").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is worth keeping."""
    return judge_quality(_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with its source in the place of a host."""
    return identify_languages(_table(spark, folder, "documents")).select("doc.doc_id", "language", "confidence", "kept")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page from its words, its declared language and its address."""
    pages = _table(spark, folder, "pages").select(
        "page_id", "url", F.regexp_extract(whole(F.col("html")), r"(?i)<html[^>]*\blang=[\"']?([A-Za-z-]+)", 1).alias("declared"),
        F.regexp_replace(whole(F.col("html")), r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ").alias("words"))
    found = identify_languages(pages, id_column="page_id", text_column="words", declared_column="declared", address_column="url")
    return found.select("doc.page_id", "doc.url", "language", "confidence", "kept")


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document's shingle set and the component of near copies it belongs to."""
    return similar_documents(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def filter_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, in every order of the filters."""
    return audit_filters(mark_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels")))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document states, and how freely they let its text be used."""
    basic = F.filter("notices", lambda n: n["basic"])

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    places = F.transform(basic, lambda n: n["word"])
    return scan_licences(_table(spark, folder, "documents")).select(
        "doc.doc_id", "n_words", F.size(basic).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        listed(F.transform(basic, lambda n: n["label"])).alias("base_labels"),
        listed(F.concat(F.col("notices.label"), F.flatten("expressions.labels"))).alias("labels"), "score")
