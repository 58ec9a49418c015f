"""Language of documents from their text, declared language and address.

Each document has three kinds of evidence: how likely its letters are in each language, the
language that its markup or metadata declares, and what other documents from the same host,
address suffix and corpus are written in.  Bayes' rule joins them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizlens.llm.common import stored, whole

LANGUAGES = ("de", "en", "es", "fr")
#: A document that no language explains better than evenly spread letters.
UNKNOWN = "und"
#: Labelled documents that the letter model is fitted on at most: those with the smallest id hashes.
FIT_ROWS = 4_000
#: Buckets for runs of three letters; a power of two.
BUCKETS = 1 << 15
#: Neighbouring runs overlap, so each counts as this part of an independent observation.
TEMPER = 0.2
#: Documents that a wider group's language shares count for in a narrower one.
SMOOTHING = 20.0


def _runs(text: str) -> np.ndarray:
    """Buckets of the text's runs of three signs, white space at both ends."""
    signs = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    mixed = (signs[:-2] * np.uint32(0x9E3779B1) ^ signs[1:-1] * np.uint32(0x85EBCA77) ^ signs[2:] * np.uint32(0xC2B2AE3D))
    return (mixed ^ mixed >> np.uint32(15)) & np.uint32(BUCKETS - 1)


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for language, texts in frame.groupby("language")["text"]:
            n = sum((np.bincount(_runs(t), minlength=BUCKETS) for t in texts), np.zeros(BUCKETS, np.int64))
            used = np.flatnonzero(n)
            yield pd.DataFrame({"language": language, "bucket": used, "n": n[used]})


def _declared(value: Column) -> Column:
    """The main part of a declared language, ``en`` for ``en-US``; empty if there is none."""
    return F.lower(F.regexp_extract(whole(value), r"^\s*([A-Za-z]+)", 1))


def fit_letters(docs: DataFrame, *, id_column: str, text_column: str, declared_column: str,
                languages: tuple[str, ...] = LANGUAGES, fit_rows: int = FIT_ROWS) -> np.ndarray:
    """Log probability of each bucket in each language, with a last column for ``UNKNOWN``.

    Fitted on at most about ``fit_rows`` documents that declare one of the languages.
    """
    labelled = docs.select(F.xxhash64(id_column).alias("order"), _declared(F.col(declared_column)).alias("language"),
                           whole(F.col(text_column)).alias("text")).where(F.col("language").isin(*languages))
    last = labelled.select("order").orderBy("order").limit(fit_rows).agg(F.max("order")).first()[0]
    counts = (labelled.where(F.col("order") <= F.lit(last)).select("language", "text")
              .mapInPandas(_count, "language string, bucket int, n long")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()) if last is not None else None
    table = np.full((BUCKETS, len(languages) + 1), 0.1)
    if counts is not None:
        for k, language in enumerate(languages):
            own = counts[counts["language"] == language]
            table[own["bucket"].to_numpy(), k] += own["n"].to_numpy()
    table[:, -1] = 1.0
    return np.log(table / table.sum(axis=0)).astype(np.float32)


def _evidence(letters: np.ndarray):
    """A function for the log likelihood of a text column in each language."""
    width = letters.shape[1]

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        rows = np.zeros((len(texts), width))
        for k, text in enumerate(texts):
            if text := text.as_py():
                runs = _runs(text)
                for start in range(0, len(runs), 1 << 16):
                    rows[k] += letters[runs[start:start + (1 << 16)]].sum(axis=0, dtype=np.float64)
        return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, width, dtype=np.int32), (rows * TEMPER).ravel())

    return evidence


def _normalised(logs: Column) -> Column:
    """Probabilities in proportion to the exponentials of ``logs``."""
    raised = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def _shares(counts: DataFrame, key: str, wider: DataFrame | None, wider_key: str | None, names: list[str]) -> DataFrame:
    """Language shares of each ``key``, drawn towards those of the wider group it lies in."""
    keep = [key] + ([wider_key] if wider_key else [])
    sums = counts.groupBy(*keep).agg(*[F.sum(n).alias(n) for n in names])
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    if wider is None:
        return sums.select(key, F.array(*[(F.col(n) + 1.0) / (total + float(len(names))) for n in names]).alias("shares"))
    return (sums.join(wider.withColumnRenamed("shares", "above"), wider_key)
            .select(*keep, F.array(*[(F.col(n) + SMOOTHING * F.get("above", F.lit(k))) / (total + SMOOTHING)
                                     for k, n in enumerate(names)]).alias("shares")))


def identify_languages(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                       declared_column: str = "lang", address_column: str = "source",
                       languages: tuple[str, ...] = LANGUAGES, fit_rows: int = FIT_ROWS) -> DataFrame:
    """The language of every document.

    Returns ``doc`` (a struct of all columns), ``language``, ``confidence`` (its probability)
    and ``kept``, false if the document has no word or is most likely in none of the
    languages.  The address may be a URL or a plain host or source name; its suffix is what
    follows the last dot.  Missing declarations and addresses form groups of their own.  An
    empty table gives an empty one.
    """
    names = [f"p{k}" for k in range(len(languages) + 1)]
    evidence = _evidence(fit_letters(docs, id_column=id_column, text_column=text_column, declared_column=declared_column,
                                     languages=languages, fit_rows=fit_rows))
    address = F.col(address_column).cast("string")
    host = F.lower(F.coalesce(F.try_parse_url(address, F.lit("HOST")), address, F.lit("")))
    read = docs.select(
        F.struct("*").alias("doc"), F.trim(whole(F.col(text_column)), F.lit(" \t\n\v\f\r")).alias("text"), host.alias("host"),
        F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"), _declared(F.col(declared_column)).alias("declared"))
    seen = read.select("host", "suffix", "declared", "text", evidence("text").alias("logs")).where("text != ''")
    cube = stored(seen.select("host", "suffix", "declared", _normalised(F.col("logs")).alias("p"))
                  .groupBy("host", "suffix", "declared")
                  .agg(*[F.sum(F.get("p", F.lit(k))).alias(n) for k, n in enumerate(names)]), "language-counts")
    cube = cube.withColumn("all", F.lit(0))
    corpus = _shares(cube, "all", None, None, names)
    suffixes = _shares(cube, "suffix", corpus, "all", names)
    hosts = stored(_shares(cube, "host", suffixes.drop("all"), "suffix", names)
                   .select(F.col("host").alias("known_host"), F.col("shares").alias("prior")), "language-hosts")
    # How often documents of each language carry a declaration; the same for all if it is rare.
    totals = [F.sum(n).over(Window.partitionBy()) for n in names]
    declared = stored(
        cube.groupBy("declared").agg(*[F.sum(n).alias(n) for n in names])
        .select(F.col("declared").alias("known_declared"),
                F.array(*[(F.col(n) + 1.0) / (t + 100.0) for n, t in zip(names, totals)]).alias("saying")),
        "language-declarations")

    even = F.array(*[F.lit(1.0)] * len(names))
    logs = F.zip_with(F.zip_with(evidence("text"), F.coalesce("prior", even), lambda x, y: x + F.log(y)),
                      F.coalesce("saying", even), lambda x, y: x + F.log(y))
    best = F.array_max("p")
    language = F.get(F.array(*[F.lit(x) for x in (*languages, UNKNOWN)]), (F.array_position("p", best) - 1).cast("int"))
    return (read.join(hosts, F.col("host") == F.col("known_host"), "left")
            .join(declared, F.col("declared") == F.col("known_declared"), "left")
            .select("doc", "text", logs.alias("logs"))
            .select("doc", "text", _normalised(F.col("logs")).alias("p"))
            .select("doc", F.when(F.col("text") == "", F.lit(UNKNOWN)).otherwise(language).alias("language"),
                    F.when(F.col("text") == "", F.lit(0.0)).otherwise(best).alias("confidence"))
            .withColumn("kept", F.col("language") != UNKNOWN))
