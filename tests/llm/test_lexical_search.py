"""Ranked search: against scoring every document for every item."""

import math
import random
import re
from collections import Counter

from contrail.llm import lexical_search
from contrail.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")))


def plain_ranking(docs, items, k=10):
    docs = [(key, terms(text)) for key, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in docs), sum(sum(c.values()) for _, c in docs)
    holders = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        weight = {t: n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) for t, n in terms(text).items()}
        found = []
        for key, c in docs:
            length = 25 + 75 * sum(c.values()) * n_docs // n_terms
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * length)) for t, w in weight.items() if c[t])
            if score > 0:
                found.append((-score, key is None, key))
        out += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(found, key=lambda f: (f[0], f[1], f[2] or 0))[:k], 1)]
    return sorted(out, key=str)


def ranking(spark, docs, items, **options):
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as rank").repartition(5)
    items = spark.createDataFrame(items, "item_id string, text string").selectExpr("*", "3 as doc_id")
    return sorted((tuple(r) for r in rank_documents(docs, items, **options).collect()), key=str)


def random_texts(count, seed, longest=60):
    draw = random.Random(seed)
    words = [f"w{int(draw.paretovariate(0.6))}" for _ in range(3000)]
    return [" ".join(draw.choices(words, k=draw.randint(1, longest))) for _ in range(count)]


def test_equals_scoring_everything(spark, monkeypatch):
    texts = random_texts(700, 1)
    docs = [(i * 7 % 1000, t) for i, t in enumerate(texts)] + [(2000 + i, texts[3]) for i in range(200)]      # many ties
    docs += [(None, texts[3]), (5000, None), (5001, ""), (5002, "... !"), (5003, "ÉA é " * 3000), (4, texts[3]), (4, texts[3])]
    items = [(f"i{i}", t) for i, t in enumerate(random_texts(70, 2, 20))] + [("copy", texts[3]), ("again", texts[3]), ("again", "é a Éa")]
    items += [(None, "w1 w2 w1"), ("none", None), ("unknown", "zzz"), ("empty", "")]
    want = plain_ranking(docs, items)
    assert ranking(spark, docs, items) == want
    monkeypatch.setattr(lexical_search.item_blocks, "__defaults__", (2000,))           # many searches instead of one
    assert ranking(spark, docs, items) == want
    assert ranking(spark, docs, items, k=3) == plain_ranking(docs, items, 3)


def test_empty_tables(spark):
    assert ranking(spark, [], [("a", "b")]) == []
    assert ranking(spark, [(1, "b")], []) == []
    assert ranking(spark, [(1, None)], [("a", "b")]) == []
