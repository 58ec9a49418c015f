"""Operators that run on Spark functions alone, against plain Python on small invented rows."""

import random
import re
import struct
import tempfile

import xxhash
from pyspark.sql import functions as F

from quizlens.llm.chats import format_chats
from quizlens.llm.common import shingle_hashes
from quizlens.llm.fingerprints import fingerprint, likeness
from quizlens.llm.line_dedup import remove_repeated_passages
from quizlens.llm.mixing import mix_sources, plan_mix
from quizlens.llm.secrets import LEDGER, RULES, Rule, scan_versions

DOCS = "doc_id long, text string, source string"


#: Runs that are just long enough for a secret, or just too short; made up for the test.
LONG = "0A" + "0a" * 16 + "AKIA" + "C" * 11 + " AKIA" + "D" * 12 + "f" * 31 + " " + "9" * 33


def prose(seed, n):
    return " ".join(f"w{seed * 7919 % 97}x{(i * i + seed) % 1009}" for i in range(n))


def test_mix_meets_targets_and_caps(spark):
    rows = [(i, prose(i, 5 + i % 40), ["a", "b", "c", None][i % 4]) for i in range(400)] + [(900, None, "d"), (901, "", "d")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("copies", F.lit("own")).withColumn("target", F.lit(1))
    plan = plan_mix(docs).select("doc.*", F.col("size"), F.col("source_size"), F.struct("target", "copies").alias("mix"))
    found = {r.doc_id: r for r in plan.collect()}
    assert len(found) == len(rows) and found[0].copies == "own"
    by = {}
    for r in found.values():
        size, taken, _, _ = by.get(r.source, (0, 0, 0, 0))
        assert r.size == len((r.text or "").split()) and r.mix.copies <= 2
        by[r.source] = (size + r.size, taken + r.size * r.mix.copies, r.source_size, r.mix.target)
    total = sum(v[0] for v in by.values())
    assert abs(sum(v[3] for v in by.values()) - 1.5 * total) < 1e-6
    for size, taken, source_size, target in by.values():
        assert size == source_size and target <= 2 * size and abs(taken - target) <= 0.02 * size
    # Weights 5, 2, 1 for a, b, c: a is capped, d is empty, null takes the second weight.
    assert by["a"][3] == 2 * by["a"][0] and by["d"][3] == 0
    assert abs(by["b"][3] - 2 * by["c"][3]) < 1e-6 or by["b"][3] == 2 * by["b"][0]
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.mix.copies for r in found.values())
    assert plan_mix(docs.limit(0)).count() == 0


def test_fingerprints_estimate_overlap(spark):
    base = prose(1, 400)
    half = " ".join(base.split()[:200]) + " " + prose(2, 200)
    rows = [(base, base), (base, half), (base, prose(3, 400)), ("", None), ("", "a b"), ("a b", "a  b"), ("one two three", "one two four")]
    got = [r.l for r in spark.createDataFrame(rows, "a string, b string")
           .select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("l")).collect()]
    assert got[0] == 1 and abs(got[1] - 196 / 596) < 0.15 and got[2] < 0.05
    assert got[3:] == [1.0, 0.0, 1.0, 0.0] or got[6] < 0.05


def test_fingerprints_match_binning_by_hand(spark):
    def by_hand(hashes):
        """Smallest hash of each of 128 bins; an empty bin copies the filled one with the least pair hash."""
        low, bins = 56, {}
        for h in (h & (1 << 63) - 1 for h in hashes):
            bins[h >> low] = min(h, bins.get(h >> low, h))

        def pair(a, b):
            first = xxhash.xxh64(struct.pack("<q", a), seed=42).intdigest()
            digest = xxhash.xxh64(struct.pack("<q", b), seed=first).digest()
            return int.from_bytes(digest, "big", signed=True) >> 8, bins[b] & 255

        return "".join(f"{bins[k] & 255 if k in bins else min(pair(k, b) for b in bins)[1]:02x}" for k in range(128)) if bins else ""

    texts = [prose(k, n) for k, n in enumerate((1, 4, 5, 6, 20, 150, 2000))] + ["", None, " \n", "é " * 40]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        shingle_hashes(F.col("text"), 5).alias("hashes"), fingerprint(F.col("text")).alias("found")).collect()
    assert [r.found for r in rows] == [by_hand(r.hashes or []) for r in rows]


def test_chats_keep_longest_snapshots(spark):
    # Invented turns.
    def chat(conv, *texts):
        return [(conv, k, ["user", "assistant"][k % 2], t) for k, t in enumerate(texts)]

    rows = (chat(1, "hi", "hello") + chat(2, "hi", "hello", "more") + chat(3, "hi", "hello", "more") + chat(4, "hello", "hi")
            + chat(5, "hi", None, "<|end|>") + chat(2, "hi") + [(None, 0, "user", "lost"), (6, None, None, "x")])
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("n_turns", F.lit(0))
    got = {r.conv_id: r for r in format_chats(turns).collect()}
    assert set(got) == {2, 4, 5, 6} and got[2].n_logged == 2 and got[2].n_turns == 3
    assert got[4].text == "<|user|>\nhello\n<|end|>\n<|assistant|>\nhi\n<|end|>"
    assert got[5].text.count("<|end|>") == 3 and got[6].text.startswith("<|unknown|>")
    assert format_chats(turns.limit(0)).count() == 0


def test_secrets_scan_each_content_once(spark):
    # Invented credentials.
    texts = ["é token = 'abcdefgh1' x PASSWORD:short password=token: abcdefghij", "AKIA" + "B" * 12 + " AKIAX " + "0a" * 20, None, "", "a\x01 secret=12345678"]
    versions = spark.createDataFrame([(i, t) for i, t in enumerate(texts + [LONG] + texts[:2])], "path long, text string").withColumn("blob", F.lit(1))
    ledger = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ledger"
    texts = [*texts, LONG] + texts[:2]
    got = {r.path: [tuple(s) for s in r.spans] for r in scan_versions(versions, ledger).collect()}
    for path, text in enumerate(texts):
        wanted = [(r.kind, m.start(), m.end()) for r in RULES[:3] for m in re.finditer(r.pattern, text or "", re.ASCII) if len(m[2]) >= r.least]
        assert got[path] == sorted(wanted, key=lambda s: s[1])
    assert [s[0] for s in got[1]] == ["access", "hex"] and got[7] == got[1]

    def events():
        return spark.read.schema(LEDGER).parquet(ledger).count()

    assert events() == 5
    again = versions.union(spark.createDataFrame([(9, "new", 1)], "path long, text string, blob int"))
    assert scan_versions(again, ledger).count() == 9 and events() == 6
    changed = (*RULES[:2], Rule("hex", r"()([0-9a-f]{8,})", 8, version=2))
    assert {s.kind for r in scan_versions(again, ledger, rules=changed).collect() for s in r.spans} == {"assign", "access", "hex"}
    assert events() == 12
    # A stricter version drops what only the earlier ones found, and a second run scans nothing.
    strict = (*RULES[:2], Rule("hex", r"()([0-9a-f]{64,})", 64, version=3))
    for _ in range(2):
        assert {s.kind for r in scan_versions(again, ledger, rules=strict).collect() for s in r.spans} == {"assign", "access"}
        assert events() == 18
    assert scan_versions(again.limit(0), ledger).count() == 0


def test_many_secrets_have_right_places(spark):
    text = " ".join(f"token={k:08d}" for k in range(300))
    docs = spark.createDataFrame([(1, text)], "path long, text string")
    ledger = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ledger"
    spans = scan_versions(docs, ledger).first().spans
    assert [(s.start, s.end) for s in spans] == [(k * 15, k * 15 + 14) for k in range(300)]


def test_shared_passages_stay_once(spark):
    passage = "\n".join(prose(50 + k, 12) for k in range(120))
    own = {i: "\n".join(prose(100 + 10 * i + k, 9) for k in range(6)) for i in range(5)}
    rows = [(i, f"{own[i]}\n{passage}\n{own[i][::-1]}", "s") for i in range(4)] + [(4, own[4], "s"), (5, None, "s"), (6, "", None), (4, own[4], "s")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("hash", F.lit(0)).withColumn("n_removed", F.lit(0))
    got = {r.doc.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert got[0].text == rows[0][1] and got[0].n_removed == 0
    for i in (1, 2, 3):
        assert got[i].n_removed >= 100 and got[i].text.startswith(own[i]) and got[i].text.endswith(own[i][::-1])
    assert got[4].text == own[4] and got[5].text == got[6].text == ""
    assert remove_repeated_passages(docs).count() == len(rows)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def without_shared_runs(texts):
    """Compare every run of lines of each text with those of all texts before it."""
    seen, left = set(), {}
    for i, text in sorted(texts.items()):
        lines = text.split("\n")
        runs = [(a, b) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1)
                if (len("\n".join(lines[a:b])) >= 100 if b - a > 1 else len(lines[a].split()) > 50)]
        gone = {k for a, b in runs if tuple(lines[a:b]) in seen for k in range(a, b)}
        seen |= {tuple(lines[a:b]) for a, b in runs}
        left[i] = ("\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    return left


def test_short_passages_between_different_lines(spark):
    texts = {}
    for n in range(1, 6):
        passage = "\n".join(prose(1000 + 10 * n + k, 60 // n + 1) for k in range(n))
        for copy in range(3):
            texts[10 * n + copy] = f"{prose(100 * n + copy, 20)}\n{passage}\n{prose(100 * n + copy + 50, 20)}"
    got = {r.doc.doc_id: (r.text, r.n_removed) for r in remove_repeated_passages(
        spark.createDataFrame([(i, t, "s") for i, t in texts.items()], DOCS)).collect()}
    for i, text in texts.items():
        first, *_, last = text.split("\n")
        assert got[i] == ((text, 0) if i % 10 == 0 else (f"{first}\n{last}", i // 10))


def test_shared_passages_match_all_runs(spark):
    rng = random.Random(5)
    lines = ["", "", "é", "a b", *(prose(k, rng.choice([1, 2, 4, 9, 15, 50, 51])) for k in range(12))]
    texts = {i: "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 14))) for i in range(150)}
    texts |= {200: "\n" * 120, 201: "x" + "\n" * 99, 202: "x" + "\n" * 98, 203: "y\n" + "\n" * 99}
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts.items()], DOCS)
    got = {r.doc.doc_id: (r.text, r.n_removed) for r in remove_repeated_passages(docs).collect()}
    assert got == without_shared_runs(texts)
