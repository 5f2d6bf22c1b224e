"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import documents, prose
from trendlens.llm import near_dedup
from trendlens.llm.exact_dedup import exact_groups
from trendlens.llm.near_dedup import near_groups, order_minhash
from trendlens.llm.rows import keyed
from trendlens.llm.span_dedup import drop_repeated_passages


def test_exact_groups_match_brute_force(spark):
    draw = random.Random(3)
    # A third of the rows share one text, with white space of different lengths.
    texts = ["same text" + " " * draw.randrange(4) if i % 3 == 0 else f"t{draw.randrange(40)}\x0b{draw.randrange(3)}" for i in range(300)]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups["".join(t.split())].append((-len(t), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).digest()) for k, g in groups.items() for _, i in g}
    for support in (0.01, 0.5):  # with and without a frequent text
        got = exact_groups(keyed(documents(spark, texts)), support).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in got} == want


def edited(text: str, n: int, seed: int) -> str:
    words, draw = text.split(), random.Random(seed)
    for _ in range(n):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def test_near_copies_form_classes_and_others_stay_apart(spark):
    base = prose(1, 200)
    shuffled = base.split()
    random.Random(5).shuffle(shuffled)
    copies = [base] + [edited(base, 4, s) for s in range(40)]
    others = [prose(s, 200) for s in range(10, 20)] + [" ".join(shuffled), edited(base, 120, 7)]
    got = {r.doc_id: r for r in near_groups(keyed(documents(spark, copies + others + [base + "\n"]))).collect()}
    assert {got[i].class_id for i in range(len(copies))} == {0}
    assert got[len(got) - 1].class_id == 0 and got[0].class_size == len(copies) + 1
    assert all(got[len(copies) + i].class_size == 1 for i in range(len(others)))
    assert sum(r.kept for r in got.values()) == 1 + len(others)


def test_no_link_between_texts_that_agree_in_a_sketch_is_lost(spark):
    """Form letters agree in the sketches of their common part, and similar ones rarely stand next to each other there."""
    form, draw = prose(1, 60, sentence=100)[:-1], random.Random(2)
    letters = [f"{form} {prose(100 + i, 40, sentence=100)[:-1]}" for i in range(150)]
    texts = letters + [edited(text, draw.randrange(12, 22), 500 + i) for i, text in enumerate(letters)]
    docs = documents(spark, texts)
    rows = keyed(docs)
    side = lambda c: near_dedup.sketches(rows).select(F.col("doc_id").alias(c), F.col("letters").alias(f"{c}_letters"), F.col("sketch").alias(f"{c}_sketch"))
    agree = F.exists(F.zip_with("a_sketch", "b_sketch", lambda x, y: x == y), lambda same: same)
    links = side("a").join(side("b"), F.col("a") < F.col("b")).where(agree).where("levenshtein(a_letters, b_letters) <= 20").select("a", "b").collect()
    want = list(range(len(texts)))
    for _ in texts:  # the smallest number of each class spreads along the links
        for a, b in links:
            want[a] = want[b] = min(want[a], want[b])
    assert {r.doc_id: r.class_id for r in near_groups(rows).collect()} == dict(enumerate(want))
    assert sorted(r.doc_id for r in near_dedup.drop_near_copies(docs).collect()) == sorted(set(want))


def test_sketches_depend_on_the_order_of_shingles():
    seeds = np.arange(1, 200, dtype=np.uint64)
    a, b = np.random.default_rng(1).integers(0, 1 << 63, (2, 60), dtype=np.uint64)
    one, other = order_minhash(np.append(a, b), seeds), order_minhash(np.append(b, a), seeds)
    # Nearly the same shingles, but those of different halves have changed their order.
    assert 0.3 < (one == other).mean() < 0.7


def test_only_the_first_place_of_a_passage_stays(spark):
    passage = prose(99, 60)
    texts = [f"{prose(i, 40)}\n{passage}\n{prose(i + 50, 40)}" for i in range(5)] + [prose(7777, 90)]
    got = {r.doc_id: r for r in drop_repeated_passages(documents(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[5].text == texts[5]
    for i in range(1, 5):
        assert got[i].text == texts[i].replace(passage + "\n", "") and got[i].n_removed > 0


def test_repeated_passages_of_short_lines_and_without_blanks_are_found(spark):
    draw = random.Random(4)
    lines = "".join(f"{prose(i, 3)[:-1]}\n" for i in range(25))
    han = "".join(chr(draw.randrange(0x4E00, 0x9FA5)) + ("。" if i % 15 == 14 else "") for i in range(120))
    texts = [f"{prose(i, 40)}\n{passage}{prose(i + 50, 40)}" for i, passage in enumerate([lines, lines, han + "\n", han + "\n"])]
    got = {r.doc_id: r.text for r in drop_repeated_passages(documents(spark, texts)).collect()}
    assert got[0] == texts[0] and got[2] == texts[2]
    assert got[1] == texts[1].replace(lines, "") and got[3] == texts[3].replace(han + "\n", "")


def test_copies_are_found_whatever_stands_before_them(spark):
    passages = [prose(900 + i, 50, sentence=100)[:-1] for i in range(20)]
    texts = [f"{prose(100 * k + i, 21 + 3 * k + i, sentence=100)[:-1]} {p} {prose(100 * k + i + 50, 30)}" for k in range(2) for i, p in enumerate(passages)]
    got = {r.doc_id: r.text for r in drop_repeated_passages(documents(spark, texts)).collect()}
    for i, p in enumerate(passages):
        assert got[i] == texts[i]
        assert p not in got[20 + i] and len(got[20 + i]) < len(texts[20 + i]) - len(p) / 3


def test_classes_of_links_with_large_numbers(spark):
    """Node numbers carry their partition in the high bits; thousands of them add up beyond 64 bits."""
    far = 20_000 << 33
    links = spark.range(60_000).selectExpr(f"{far} + id * 2 a", f"{far} + id * 2 + 1 b")
    found = near_dedup.classes(links)
    assert found.where("root = node - 1").count() == found.count() == 60_000  # the smaller node of each link is the root
