"""Filter audit, conversation tree and licence scan, against plain Python on small invented rows."""

import hashlib
import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from quizlens.llm.filter_audit import audit_filters, mark_documents, positional_popcounts
from quizlens.llm.licences import BASE, evaluate, scan, scan_licences
from quizlens.llm.prefix_trie import conversation_tree, subtree_sums


def test_popcounts_of_each_bit():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 10, 1000):
        words = rng.integers(0, 2 ** 32, n, dtype=np.uint32)
        assert positional_popcounts(words).tolist() == [int((words >> k & 1).sum()) for k in range(32)]


def failures(rows):
    """Letters of the filters that each document fails."""
    found = []
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in rows)
        found.append({letter for letter, fails in zip("ABCDE", (
            len(words) < 200, 2 * len(set(words)) < len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text), earlier)) if fails})
    return found


def test_audit_matches_filtering_in_every_order(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["Ab", "c", "d", "#"][:rng.choice([3, 4])]) + str(rng.randint(0, rng.choice([5, 900])))
                      for _ in range(rng.choice([3, 199, 200, 260]))) for _ in range(25)] + [None, "", " \n"]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(120)]
    rows += [rows[0], (None, texts[0], "en"), (None, texts[0], "en"), (500, "x " * 3000, "long")]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 120, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("good", F.lit(1)).withColumn("A", F.lit("x"))
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(0, 0, 0)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): r for r in audit_filters(mark_documents(docs, known)).collect()}
    marks = [((lang or ""), f, labels.get(i, (0, 0))) for (i, _, lang), f in zip(rows, failures(rows))]
    parts = {m[0] for m in marks}
    assert len(got) == len(parts) * 600
    for part in parts:
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = own = [m for m in marks if m[0] == part]
            for step, letter in enumerate(order, 1):
                gone, left = [m for m in left if letter in m[1]], [m for m in left if letter not in m[1]]
                r = got[part, order, step]
                total[letter] += len(gone)
                assert (r.kept, r.removed, r.good_lost, r.toxic_lost) == (len(left), len(gone), sum(m[2][0] for m in gone), sum(m[2][1] for m in gone))
                assert r.redundant == sum(letter in m[1] for m in own) - len(gone) and r.unique_fails == sum(m[1] == {letter} for m in own)
        assert all(got[part, order, step].shapley == total[order[step - 1]] for order in ("ABCDE", "EDCBA") for step in range(1, 6))
    assert audit_filters(mark_documents(docs.limit(0), known.limit(0))).count() == 0


def test_sums_of_deep_and_wide_trees():
    rng = random.Random(3)
    chain, star = [-1, *range(3000)], [-1] + [0] * 3000
    forest = [-1 if rng.random() < 0.02 or k == 0 else rng.randint(max(0, k - 9), k - 1) for k in range(2000)]
    for parents in (chain, star, forest, [-1], []):
        values = [rng.randint(0, 9) for _ in parents]
        wanted = values.copy()
        for k in range(len(parents) - 1, -1, -1):
            if parents[k] >= 0:
                wanted[parents[k]] += wanted[k]
        assert subtree_sums(parents, [values, [1] * len(parents)])[0] == wanted


def tree(chats):
    """All different beginnings of ``chats`` (id to list of role and text) with their figures."""
    nodes = {}
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    found = {}
    for node, held in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(held) if len(chats[c]) == len(node))
        found[min(held), len(node)] = (
            min(nodes[node[:-1]]) if node else None, len(held), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n for m in nodes if m) for n in below),
            sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest())
    return found


def test_conversation_tree(spark):
    # Invented turns.
    rng = random.Random(4)
    chats = {c: [(rng.choice(["user", ""]), rng.choice(["hi", "é", "", "more"])) for _ in range(rng.randint(0, 5))] for c in range(60)}
    chats |= {c: [("user", "hi"), ("assistant", "hello")] for c in range(100, 140)}
    chats[200] = [("user", str(k)) for k in range(60)]
    chats[9999] = chats[10001] = [("user", "late")]
    rows = [(c, None if k == 0 else k, role or None, text or None) for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost")], "conv_id long, turn long, role string, text string")
    turns = turns.withColumn("depth", F.lit("own")).withColumn("a", F.lit(0))
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in conversation_tree(turns, ids).collect()}
    assert got == tree(chats)
    assert conversation_tree(turns).count() == len(got)
    assert conversation_tree(turns.limit(0)).count() == 0


def test_licence_expressions():
    assert evaluate("mit or gpl-3.0-only") == ({"mit", "gpl"}, 1.0)
    assert evaluate("mit and (gpl-2.0+ or apache-2.0) and cc-by-nc-4.0") == ({"mit", "gpl", "apache", "cc-by-nc"}, 0.2)
    assert evaluate("mit or gpl-2.0 and cc-by-nc-4.0").freedom == 1.0 and evaluate("(mit or gpl-2.0) and cc-by-nc-4.0").freedom == 0.2
    assert evaluate("gpl-2.0 with classpath-exception-2.0 and mit") == ({"gpl", "classpath-exception-2.0", "mit"}, 0.75)
    for bad in ("", "mit or", "or mit", "(mit", "mit)", "mit gpl", "mit / gpl", "unheard-of", "()", "with with mit"):
        assert evaluate(bad) is None


def test_licences_match_a_word_by_word_search(spark):
    rng = random.Random(6)
    pieces = ["MIT", "License", "gnu", "General", "public", "license", "apache", "CC", "BY", "by-nc", "é", "x", "\n", "-", "MIT License", "CC BY"]
    texts = [rng.choice([" ", "-", ""]).join(rng.choice(pieces) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "", "mit license " * 5000, "// SPDX-License-Identifier: MIT OR GPL-2.0 */\nx", "license: to kill", "LICENSE: Apache-2.0, or not"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit(0)).withColumn("score", F.lit(2))
    got = {r.doc.doc_id: r for r in scan_licences(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        wanted = [(label, k) for k in range(len(words)) for phrase, label in BASE.items() if words[k:k + phrase.count(" ") + 1] == phrase.split()]
        assert got[i].n_words == len(words) and sorted((n.label, n.word) for n in got[i].notices if n.basic) == sorted(wanted)
        assert 0 <= got[i].score <= 1 and (got[i].score > 0) == bool(got[i].notices or got[i].expressions)
    assert [(e.expression, e.labels) for e in got[303].expressions] == [("mit or gpl-2.0", ["gpl", "mit"])]
    assert not got[304].expressions and got[305].expressions[0].expression == "apache-2.0"
    assert scan(b"\xff") == (1, [], []) and scan_licences(docs.limit(0)).count() == 0
