"""The corpus pipeline: every stage on odd rows, and a whole run over planted copies and passages."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline as P
from tests.llm.test_native_operators import prose

FILTERS = dict(P.STAGES[:-1])


@pytest.fixture(scope="module")
def given(spark, small_folder):
    """Documents in known languages, with columns whose names the stages might use themselves."""
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    return docs.withColumn("kept", F.lit("own")).withColumn("size", F.lit(1)).withColumn("key", F.lit(None).cast("int"))


def planted(spark, given, rows):
    """Rows of id, text, language and source in the layout of ``given``."""
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return given.limit(0).unionByName(made.withColumn("n_chars", F.char_length("text").cast(given.schema["n_chars"].dataType)), allowMissingColumns=True)


def odd_rows(given):
    """Rows without a text, a source, a language or an id, empty ones, a very long one, and repeats."""
    long = " ".join(prose(k, 1000) for k in range(60))
    return [(-1, None, "en", "a"), (-2, "", "en", None), (-3, " \n\t", None, "a"), (-3, " \n\t", None, "a"),
            (-4, long, "en", "a"), (None, prose(90, 80), "en", None), (None, prose(90, 80), "en", None)]


@pytest.mark.parametrize("name", FILTERS)
def test_stage_takes_odd_and_empty_tables(spark, given, small_folder, name):
    docs = given.unionByName(planted(spark, given, odd_rows(given)))
    left = FILTERS[name](spark, docs, small_folder)
    assert left.columns == docs.columns and [f.dataType for f in left.schema] == [f.dataType for f in docs.schema]
    ids = Counter(r.doc_id for r in left.select("doc_id").collect())
    assert ids and set(ids) <= {r.doc_id for r in docs.select("doc_id").collect()}
    if name == "language ID":
        assert not {-1, -2, -3} & set(ids) and len(ids) >= given.count()
    if name == "line dedup":
        assert not {-1, -2, -3} & set(ids) and ids[-4] == 1 and ids[None] == 2
    if name == "n-gram Jaccard join":
        assert ids[-4] == ids[None] == 1 and set(ids.values()) == {1}
    assert FILTERS[name](spark, docs.limit(0), small_folder).count() == 0


def test_last_stage_encodes_every_row(spark, given, small_folder):
    docs = planted(spark, given, odd_rows(given))
    got = P.token_ids(spark, docs, small_folder).collect()
    assert len(got) == docs.count() and all(r.round_trip and r.n_tokens == len(r.ids) for r in got)
    assert {r.doc_id: r.n_tokens for r in got}[-1] == 0
    assert P.token_ids(spark, docs.limit(0), small_folder).count() == 0


def test_whole_run(spark, given, scratch):
    clean = [r.doc_id for r in given.where(F.char_length("text") > 400).orderBy("doc_id").limit(60).collect()]
    donor = given.where((F.col("lang") == "en") & ~F.col("doc_id").isin(clean) & (F.char_length("text") > 400)).orderBy("doc_id").limit(4)
    own = [" ".join(r.text.split()) for r in donor.collect()]
    passage = " ".join(" ".join(own[3].split()[k % 40:]) for k in range(3))
    near = own[1].split()
    near[len(near) // 2] = "changed"
    rows = [(10_000, own[0], "en", "a"), (10_001, own[0], "en", "a"),                    # a text and its copy
            (10_002, own[1], "en", "a"), (10_003, " ".join(near), "en", "a"),            # a text and its near copy
            (10_004, f"{passage}\n{own[2]}", "en", "a"), (10_005, f"An ending of its own.\n{passage}", "en", "a"),
            (10_006, passage, "en", "a"), (10_007, None, "en", "a"), (10_008, "\n\t", None, "a")]
    docs = given.where(F.col("doc_id").isin(clean)).unionByName(planted(spark, given, rows))
    docs.write.parquet(f"{scratch}/documents.parquet")
    # Weights differ between sources, so small documents may be left out; copies must never come back.
    got = P.run(spark, scratch).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: library.decode(r.ids, skip_special_tokens=False) for r in got}
    assert all(r.round_trip for r in got) and not {10_001, 10_003, 10_006, 10_007, 10_008} & set(texts)
    assert sum(passage in text for text in texts.values()) <= 1 and texts.get(10_005, "An ending of its own.") == "An ending of its own."
    assert len(texts) > 40 and max(Counter(r.doc_id for r in got).values()) <= 2
