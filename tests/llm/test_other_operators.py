"""BPE, HTML text, quality, languages and near copies, against libraries, brute force and held-out rows."""

import html
import os
import random
import re
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quizlens.llm import html_text
from quizlens.llm.bpe import Vocabulary, bpe
from quizlens.llm.language import identify_languages
from quizlens.llm.quality import judge_quality, text_counts
from quizlens.llm.similar_texts import similar_documents, without_near_copies

DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_bpe_matches_the_library(vocabulary_file):
    own, library = Vocabulary(vocabulary_file), Tokenizer.from_file(vocabulary_file)
    rng = random.Random(3)
    signs = [*map(chr, range(0x250)), " ", "　", "\U0001f600", "<|endoftext|>", "'s", "  ", "the", "ing"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    texts += ["", "ab" * 2000 + " " * 900 + "é" * 300, "x" * 199, "y" * 201]
    for text in texts:
        ids = array("i", own.encode(text)).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_bpe_columns(spark, vocabulary_file):
    encode, decode, round_trip = bpe(spark, vocabulary_file)
    rows = spark.createDataFrame([("two words",), ("",), (None,)], "text string").select("text", encode("text").alias("ids"))
    assert [r.back for r in rows.select(decode("ids").alias("back")).collect()] == ["two words", "", ""]
    both = [(r.ids, r.done) for r in rows.select("ids", round_trip("text").alias("done")).collect()]
    assert [(done.ids, done.text) for _, done in both] == [(ids, text) for (ids, _), text in zip(both, ["two words", "", ""])]
    assert rows.limit(0).select(round_trip("text")).count() == 0


def test_bpe_forgets_pieces_beyond_its_memory(vocabulary_file, monkeypatch):
    monkeypatch.setattr("quizlens.llm.bpe.REMEMBERED", 4000)
    own, library = Vocabulary(vocabulary_file), Tokenizer.from_file(vocabulary_file)
    text = " ".join(f"word{k % 60} {k}" for k in range(600))
    assert array("i", own.encode(text)).tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(own.spaced) < 12 and own.spaced.used <= 2000


def test_html_trees_on_unseen_pages(spark):
    trees = html_text.fit(spark, pages=200)
    rng, right, count = random.Random(99), 0, 0
    for _ in range(150):
        page, main = html_text.example_page(rng)
        blocks = html_text.Page(page).blocks()
        kept = html_text.main_texts([page], trees)[0].split("\n")
        right += sum((text in kept) == (k in main) for k, (_, text) in enumerate(blocks))
        count += len(blocks)
    assert right / count > 0.95
    page = ("<nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>one\n two<br>three<p>four</article>"
            "<div class='comments'><p>nice post</p></div><script>var a='<p>x</p>'</script><footer>end</footer>")
    assert html_text.main_texts(["", page, "<"], trees)[:2] == ["", "A & B\none two three\nfour"]
    assert html_text.main_texts([], trees) == []


def test_html_blocks_and_left_out_tags():
    def blocks(html):
        return [text for _, text in html_text.Page(html).blocks()]

    assert blocks("<head><title>hidden</title><meta><body><p>seen") == blocks("<html><head><title>hidden</title><p>seen</html>") == ["seen"]
    assert blocks("<head><style>a{}</style>bare text") == ["bare text"]
    assert blocks("<p>super<wbr>cali<br>fragi <img src=x>listic<input>!</p>") == ["supercali fragi listic!"]
    assert blocks("one<hr>two<p>three</p>four <b>and</b> five") == ["one", "two", "three", "four and five"]


def test_given_pages_give_their_articles(spark, small_folder):
    def article(page):
        inner = re.search("<article[^>]*>(.*?)</article>", page, re.S)[1]
        parts = re.split("</?(?:p|h1)[^>]*>", re.sub("<br[^>]*>", " ", inner))
        return "\n".join(text for part in parts if (text := " ".join(html.unescape(re.sub("<[^>]+>", "", part)).split())))

    trees = html_text.fit(spark)
    pages = [r.html for r in spark.read.parquet(f"{small_folder}/pages.parquet").select("html").collect()]
    assert html_text.main_texts(pages, trees) == [article(page) for page in pages] and pages
    notice = "This site uses cookies."
    assert html_text.main_texts([notice + pages[0], pages[0].replace("</head>", "")], trees) == [article(pages[0])] * 2
    plain = "<body>" + "<hr>".join(" ".join(["plain words that go on for a while, as articles do."] * 12) for _ in range(2))
    assert html_text.main_texts([plain], trees)[0].count("\n") == 1


def test_html_columns(spark):
    rows = spark.createDataFrame([(None,), ("",), ("<article><p>" + "long text, " * 50_000,), (None,)], "html string")
    extract = html_text.extractor(spark, pages=100)
    assert [len(r.text) for r in rows.select(extract("html").alias("text")).collect()] == [0, 0, 549_999, 0]
    assert rows.limit(0).select(extract("html")).count() == 0


def test_text_counts():
    assert text_counts("a b c a b c\n\nx #1\nx #1") == (10, 12, 2, 3, 1, 6)
    assert text_counts("") == (0, 0, 0, 0, 0, 0)
    rng = random.Random(4)
    for _ in range(500):
        text = "".join(rng.choice(["a", "b", "é#", " ", " ", "\n", "\x1c", "　", "\t"]) for _ in range(rng.randint(0, 60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [words[k:k + 3] for k in range(len(words) - 2)]
        repeated = {k + d for k, window in enumerate(windows) if windows.count(window) > 1 for d in range(3)}
        assert text_counts(text) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines),
                                     sum(line in lines[:k] for k, line in enumerate(lines)), len(repeated))


def test_quality_rejects_outliers_only(spark):
    rng = random.Random(5)

    def text(marks=""):
        return " ".join("".join(rng.choice("abcdeinorst") for _ in range(rng.randint(2, 8))) + marks for _ in range(120))

    rows = [(i, text(), "en", "a" if i % 3 else None) for i in range(150)] + [(200 + i, text("###"), "en", "a") for i in range(15)]
    rows += [(300, None, None, None), (301, "short", "en", "b"), (302, text(), None, "alone"), (0, *rows[0][1:])]
    docs = spark.createDataFrame(rows, DOCS).withColumn("kept", F.lit(1)).withColumn("v", F.lit(1))
    got = {r.id: r.kept for r in judge_quality(docs).collect()}
    assert {i for i, kept in got.items() if not kept} == {*range(200, 215), 300, 301}
    assert judge_quality(docs).count() == len(rows) and judge_quality(docs.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark, small_folder):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet").withColumn("language", F.lit("own"))
    truth = {r.doc_id: r.lang for r in docs.collect() if r.text}
    hidden = docs.withColumn("lang", F.when(F.col("doc_id") % 3 == 0, F.lit(None)).when(F.col("doc_id") % 3 == 1, F.concat("lang", F.lit("-XX"))).otherwise(F.col("lang")))
    odd = spark.createDataFrame([(-1, None, "en", None), (-2, "  ", None, "x.org"), (-3, "0101 1100 " * 50, None, None)], DOCS)
    found = identify_languages(hidden.unionByName(odd, allowMissingColumns=True)).select("doc.doc_id", "language", "kept").collect()
    got = {r.doc_id: r for r in found}
    assert len(found) == len(truth) + 3 and all(not got[i].kept for i in (-1, -2, -3))
    assert sum(got[i].language == lang for i, lang in truth.items()) >= 0.99 * len(truth)
    assert identify_languages(docs.limit(0)).count() == 0


def components_by_hand(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in texts.items():
        words = (text or "").translate(lower).split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in texts}


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(8)
    bases = [[f"w{rng.randint(0, 400)}" for _ in range(rng.choice([3, 6, 30, 120]))] for _ in range(40)]
    passage = [f"p{i}" for i in range(40)]
    texts = {}
    for i in range(260):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            words[rng.randrange(len(words))] = rng.choice(["New", "edit", f"e{i}"])
        texts[i] = " ".join((passage if rng.random() < 0.3 else []) + words)
    texts |= {500: None, 501: "", 502: "One TWO", 503: "one two", 504: "É two", 505: "é two"}
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in texts.items()], DOCS).withColumn("key", F.lit(0)).withColumn("n", F.lit(0))
    got = {r.id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == components_by_hand(texts)
    again = docs.union(docs.where("doc_id = 502")).union(docs.where("doc_id = 7").withColumn("doc_id", F.lit(None).cast("long")))
    left = [r.doc_id for r in without_near_copies(again).collect()]
    assert sorted(i for i in left if i is not None) == sorted({c for _, c in got.values()}) and left.count(None) == 1
    assert similar_documents(docs.limit(0)).count() == 0


def test_large_groups_and_long_texts_keep_all_links(spark, monkeypatch):
    # Chains of edits: neighbours link, the ends don't, so leaders alone don't join them.
    monkeypatch.setattr("quizlens.llm.similar_texts.PART", 9)
    monkeypatch.setattr("quizlens.llm.similar_texts.PART_TOKENS", 3000)
    rng, texts = random.Random(9), {}
    for chain in range(12):
        words = [f"c{chain}w{k}" for k in range(200)]
        for step in range(12):
            texts[100 * chain + step] = " ".join(words)
            start = rng.randrange(180)
            words[start:start + 14] = [f"c{chain}s{step}w{k}" for k in range(14)]
    long = [f"x{k * k}" for k in range(150_000)]
    texts |= {9000 + k: " ".join(long[k * 9000:k * 9000 + 90_000]) for k in range(4)}
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in texts.items()], DOCS)
    assert {r.id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()} == components_by_hand(texts)


def test_different_texts_under_one_id_are_judged_apart(spark):
    base, other = [" ".join(f"{sign}{i}" for i in range(80)) for sign in "ab"]
    rows = [(1, base), (5, base + " end"), (5, other), (5, other), (6, other + " end"), (7, "alone"), (7, None), (7, base), (None, base)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], DOCS)
    left = [(r.doc_id, r.text) for r in without_near_copies(docs).collect()]
    assert sorted(left, key=str) == sorted([(1, base), (5, other), (7, "alone"), (7, None), (None, base)], key=str)


def test_bpe_matches_the_library_on_odd_white_space(vocabulary_file):
    own, library = Vocabulary(vocabulary_file), Tokenizer.from_file(vocabulary_file)
    library.no_truncation()
    library.no_padding()
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice("    \n\t\r\x1c\x85 　'stre.1é漢😀") for _ in range(rng.randint(0, 14)))
        assert array("i", own.encode(text)).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
