"""From raw documents to token ids for language-model training.

``run(spark, folder)`` reads ``documents.parquet`` in the folder and applies the stages in
order.  Each is written to shared storage before the next one reads it.  All but the last
return documents with the columns they came with, further columns included.  A stage given
an empty table returns an empty one.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.llm.bpe import bpe
from quizlens.llm.common import WORD, stored, whole
from quizlens.llm.language import identify_languages
from quizlens.llm.line_dedup import remove_repeated_passages
from quizlens.llm.mixing import mix_sources
from quizlens.llm.similar_texts import without_near_copies


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents without words and those in none of the known languages.

    A null text counts as empty.  Rows with the same text, language and source, repeated rows
    among them, are all kept or all left out.
    """
    return identify_languages(docs).where("kept").select("doc.*")


def unrepeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages of whole lines that a document with a smaller id also has.

    A document of which nothing but white space is left leaves the corpus, one with a null
    text too.  Repeated rows count as one document: a passage stays in each of them or in none.
    """
    left = remove_repeated_passages(docs).where(F.col("text").rlike(WORD))
    return left.select([F.col("text") if c == "text" else F.char_length("text").cast(kind).alias(c) if c == "n_chars"
                        else F.col("doc")[c].alias(c) for c, kind in docs.dtypes])


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Of repeated rows one stays.  Texts without words have no near copies.
    """
    return without_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out the documents of each source to reach its target size.

    Documents without a source form one of their own.  Rows that repeat id and text are taken
    equally often.
    """
    return mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text, and check that its ids decode to the same text.

    A null text counts as empty and has no ids; every row gives one.
    """
    coder = bpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = docs.select("doc_id", "lang", "source", whole(F.col("text")).alias("text"), coder.round_trip(F.col("text")).alias("done"))
    return encoded.select("doc_id", "lang", "source", F.size("done.ids").cast("long").alias("n_tokens"), "done.ids",
                          (F.col("done.text") == F.col("text")).alias("round_trip"))


STAGES = [
    ("language ID", known_languages),
    ("line dedup", unrepeated_passages),
    ("n-gram Jaccard join", one_of_each),
    ("mixing sources", mixed_sources),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "corpus-" + name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
