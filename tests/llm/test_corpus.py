"""Each corpus operator against a plain computation of the same result on small, odd tables."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from contrail.llm import (bpe_codec, components, decontamination, line_dedup, ngram_join, quality_classifier,
                          quality_rules, queries, sharding, substring_dedup, token_counts, warc)
from contrail.llm.queries import vocabulary

RNG = np.random.default_rng(3)
WORDS = ["".join(RNG.choice(list("abcdeinorst"), RNG.integers(2, 9))) for _ in range(900)]
SCHEMA = "doc_id long, text string, n_words string, size int, row int"      # with names that operators use too


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def edited(text, at, word="changed"):
    words = text.split(" ")
    for i in at:
        words[i] = word
    return " ".join(words)


BASE = prose(200, 1)
PASSAGE = prose(70, 2)
TEXTS = [
    None, "", " \t\n ", "one", "One", "a\n\nb\n", BASE, BASE, BASE.upper(), edited(BASE, [10, 100]), edited(BASE, [60]),
    prose(60, 4) + " " + PASSAGE + " " + prose(60, 5), prose(90, 6) + " " + PASSAGE, prose(5000, 7), "x" * 30_000,
    "<|endoftext|> it's 'S  \n 1234 ñandú ÀÉ é 中文 \U0001f600 <|endoftext|", "=" * 700 + " " * 50,
    *[f"{prose(80, 20 + i)}\n  Shared Line {'a' * (i % 2)}\t\n{prose(30, 50 + i)}" for i in range(24)],
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", i, None) for i, t in enumerate(TEXTS)] + [(None, "no key", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect() if r["doc_id"] is not None}


def test_token_counts_equal_the_library(docs, empty):
    vocab = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_str(vocab)
    got = by_id(token_counts.with_token_counts(docs, vocab), "n_tokens")
    assert got == {i: (len(library.encode(t or "").ids),) for i, t in enumerate(TEXTS)}
    assert token_counts.with_token_counts(empty, vocab).count() == 0


def test_transducer_on_random_text_and_a_full_table(monkeypatch):
    vocab = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_str(vocab)
    parts = ["'s", "'re", "'T", " ", "  ", "\n", "a", "the", "é", "12", "!", "<|endoftext|>", "\x1c", "\x85", "====", "\0", "中"]
    texts = ["".join(RNG.choice(parts, RNG.integers(0, 40))) for _ in range(3000)]
    want = [len(e.ids) for e in library.encode_batch(texts)]
    assert token_counts.transducer(vocab, token_counts.packed_classes()).count(texts).tolist() == want
    monkeypatch.setattr(token_counts, "MAX_STATES", -3000)      # hardly any room: states are dropped again and again
    small = token_counts.TokenTransducer(vocab, token_counts.packed_classes())
    assert small.count(texts[:200]).tolist() == want[:200]


def test_token_counts_of_very_long_words():
    vocab = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_str(vocab)
    letters = "".join(RNG.choice(list("abcdefghijklmnopqrstuvwxyz"), 200_000))
    texts = ["=" * 1_000_000, "so " + "=" * 300_000 + " on", letters, "a" + "abc" * 70_000, "\u4e2d\u6587" * 40_000]
    machine = token_counts.transducer(vocab, token_counts.packed_classes())
    assert machine.count(texts).tolist() == [len(library.encode(t).ids) for t in texts]


@pytest.mark.parametrize("room", [250_000, -3000])
def test_chunk_maps_compose_on_repetitive_words(monkeypatch, room):
    monkeypatch.setattr(token_counts, "CHUNK", 4)               # words span many chunks and several runs
    monkeypatch.setattr(token_counts, "RUN_BYTES", 64)
    monkeypatch.setattr(token_counts, "MAX_STATES", room)
    vocab = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_str(vocab)
    texts = []
    for _ in range(150):
        units = ["".join(RNG.choice(list("=-ae \u00e9"), RNG.integers(1, 4))) for _ in range(2)]
        texts.append("".join(u * int(RNG.integers(1, 40)) for u in RNG.choice(units, 3)))
    machine = token_counts.TokenTransducer(vocab, token_counts.packed_classes())
    assert machine.count(texts).tolist() == [len(e.ids) for e in library.encode_batch(texts)]


def test_codec_equals_the_library(docs, empty):
    vocab = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_str(vocab)
    want = {}
    for i, t in enumerate(TEXTS):
        ids = library.encode(t or "", add_special_tokens=False).ids
        want[i] = (len(ids), ids, library.decode(ids, skip_special_tokens=False))
    assert by_id(bpe_codec.encode_decode(docs, vocab), "n_tokens", "ids", "decoded") == want
    digests = by_id(bpe_codec.encode_decode(docs, vocab, digests=True), "ids_sha256")
    assert digests[6][0] == hashlib.sha256(" ".join(map(str, want[6][1])).encode()).hexdigest()
    assert bpe_codec.encode_decode(empty, vocab).count() == 0


def test_chunk_joins_are_repaired(monkeypatch):
    monkeypatch.setattr(bpe_codec, "CUT_MASK", 3)       # cuts within most words
    vocab = vocabulary("word_bpe_49k.json")
    library, own = Tokenizer.from_str(vocab), bpe_codec.Codec(vocab)
    parts = ["'s", " ", "\n", "a", "The", "É", "é", "İ", "ŉ", "1", "!", "<|endoftext|>", "ß", "Σ", "\x85", " "]
    for _ in range(1500):
        text = "".join(RNG.choice(parts, RNG.integers(0, 30)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == (len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))


def test_archives_round_trip(spark, scratch):
    pages = [(i, f"http://h/{i} ü", t) for i, t in enumerate([None, "", "é" * 600, "é" * 600, "short", "short", "b" * 700_000, "b" * 700_000])]
    frame = spark.createDataFrame(pages + [(None, None, "z")], "page_id long, url string, html string")
    warc.write_archives(frame, scratch + "/a")
    got = {r["record_id"]: tuple(r)[2:] for r in warc.read_archives(spark, scratch + "/a").collect()}
    last = {t: str(i) for i, _, t in pages}
    for i, _, t in pages:
        body = (t or "").encode()
        refers = last[t] if len(body) >= 1000 and last[t] != str(i) else None
        assert got[str(i)] == (len(body), hashlib.sha1(body).hexdigest(), "revisit" if refers else "response", refers)
    assert len(got) == len(pages) + 1
    bundle = bytes(spark.read.format("binaryFile").load(scratch + "/a").where("length > 0").first()["content"])
    reader = warc.BundleReader(bundle)
    assert all(reader.get(name) == data for name, data in warc.BundleReader(bundle).records())
    warc.write_archives(frame.limit(0), scratch + "/none")
    assert warc.read_archives(spark, scratch + "/none").count() == 0


def test_common_lines_are_dropped(docs, empty):
    key = lambda line: line.encode().strip(b" \t\n\v\f\r").lower()
    seen = Counter(k for t in [*TEXTS, "no key"] for k in {key(x) for x in (t or "").split("\n")})
    want = {}
    for i, t in enumerate(TEXTS):
        lines = (t or "").split("\n")
        kept = [x for x in lines if not key(x) or seen[key(x)] < 10]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert by_id(line_dedup.drop_common_lines(docs), "text", "n_lines", "n_dropped") == want
    assert sum(w[2] for w in want.values()) == 24
    assert line_dedup.drop_common_lines(empty).count() == 0


def test_quality_statistics_and_rules(docs, spark):
    extra = ["a b c a b c x y z", "a a a a a", "q q q r q q q", "l 1\nl 1\n \n \nl 1"]
    texts = dict(enumerate(TEXTS)) | {100 + i: t for i, t in enumerate(extra)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = {}
    for i, t in texts.items():
        words, places = re.findall(r"[^\x20\x09-\x0D]+", t or ""), defaultdict(list)
        for k in range(len(words) - 2):
            places[tuple(words[k:k + 3])].append(k)
        repeated = {p + j for at in places.values() if len(at) > 1 for p in at for j in range(3)}
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want[i] = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), len(repeated))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert by_id(quality_rules.with_statistics(frame), *names) == want
    named = quality_rules.with_statistics(frame.withColumn("word_statistics", F.lit("kept")))
    assert by_id(named, *names, "word_statistics") == {i: (*w, "kept") for i, w in want.items()}
    verdict = by_id(quality_rules.apply_rules(docs), "rejected_by")
    assert verdict[6] == verdict[13] == (None,) and None not in verdict[0] + verdict[8] + verdict[14]
    assert quality_rules.apply_rules(docs.limit(0)).count() == 0


def test_quality_classifier_learns(spark):
    # Made-up debris: the same words with symbols after them.
    rows = [(i, prose(60, 900 + i) if i % 2 else prose(60, 900 + i).replace(" ", "%%% "), i % 2) for i in range(200)]
    frame = spark.createDataFrame(rows + [(None, None, None)], "doc_id long, text string, label int")
    texts, labels = frame.select("doc_id", "text"), frame.where("doc_id < 100 or doc_id is null").select("doc_id", "label")
    model = quality_classifier.train(texts.unionByName(texts), labels.unionByName(labels))        # repeated rows count once
    assert (quality_classifier.train(texts, labels).leaf == model.leaf).all()
    scored = quality_classifier.with_scores(frame, model).where("doc_id >= 100").collect()
    assert np.mean([(r["score"] >= 0.5) == r["label"] for r in scored]) > 0.95
    assert quality_classifier.with_scores(frame.limit(0), model).count() == 0


def test_repeated_passages(docs, empty):
    found = substring_dedup.repeated_passages(docs).collect()
    pairs = {(r["other"], r["doc_id"]) for r in found}
    assert {(6, 7), (6, 8), (6, 9), (6, 10), (11, 12)} <= pairs
    assert {i for pair in pairs for i in pair} <= {6, 7, 8, 9, 10, 11, 12}
    shared = next(r for r in found if r["doc_id"] == 12)
    assert (shared["start"], shared["n_words"], shared["other_start"]) == (90, 70, 60)
    assert substring_dedup.repeated_passages(empty).count() == 0


def test_passages_apart_swapped_and_edited():
    a, b, between = prose(60, 601), prose(60, 602), prose(60, 603)

    def found(left, right):
        x, y = substring_dedup.word_shingles(left), substring_dedup.word_shingles(right)
        anchors = [(i, np.flatnonzero(y == v).tolist()) for i, v in enumerate(x) if v in y]
        return sorted(substring_dedup.matching_passages(x, y, anchors, 46, 80)[0])

    assert found(f"{a} {b}", f"{a} {between} {b}") == [(0, 0, 56, 100), (60, 120, 56, 100)]
    assert found(f"{a} {b}", f"{b} {a}") == [(0, 60, 56, 100), (60, 0, 56, 100)]
    passage = prose(50, 604).split(" ")
    for at in range(50):         # one word changed, added or left out
        for edit in (["new"], ["new", passage[at]], []):
            assert found(" ".join([between, *passage, a]), " ".join([b, *passage[:at], *edit, *passage[at + 1:], prose(60, 605)]))


def test_passages_around_a_notice_of_an_earlier_document(spark):
    """Two documents share 60 words; the middle 40 (or 30) of them also stand in the first document of all."""
    rows, pairs = [], set()
    for i in range(300):
        notice = prose(40 if i % 2 else 30, 10_000 + i)
        passage = f"{prose((60 - len(notice.split())) // 2, 20_000 + i)} {notice} {prose((60 - len(notice.split())) // 2, 30_000 + i)}"
        rows += [(i, f"{prose(60, 40_000 + i)} {notice} {prose(60, 50_000 + i)}"),
                 (1000 + i, f"{prose(70, 60_000 + i)} {passage} {prose(40, 70_000 + i)}"),
                 (2000 + i, f"{prose(30, 80_000 + i)} {passage} {prose(90, 90_000 + i)}")]
        pairs.add((2000 + i, 1000 + i))
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {(r["doc_id"], r["other"]) for r in found}
    assert got <= pairs and len(got) >= 0.99 * len(pairs)
    assert {r["n_words"] for r in found} == {60}


def test_repetitive_texts_have_few_windows(spark):
    long = "same " * 300_000
    found = substring_dedup.repeated_passages(spark.createDataFrame([(1, long), (2, long), (3, "same " * 60)], "doc_id long, text string"))
    assert {(r["doc_id"], r["other"]) for r in found.collect()} >= {(2, 1), (3, 1)}


def test_compact_windows_cover_every_range():
    values = RNG.integers(0, 40, (3, 60))
    for row, nodes in zip(values, substring_dedup.wide_nodes(values, 7)):
        lowest = {i for a in range(60) for b in range(a + 7, 61) for i in range(a, b) if row[i] == row[a:b].min()}
        assert set(np.flatnonzero(nodes).tolist()) == lowest
    assert not substring_dedup.wide_nodes(values[:, :6], 7).any()


def test_contamination(docs, spark):
    items = [(1, " ".join(PASSAGE.split()[5:40])), (2, "one"), (3, None), (4, "..."), (5, prose(40, 99)), (6, " ".join(PASSAGE.split()[5:40]) + " end")]
    got = by_id(decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")), "n_words", "n_hit", "items", "contaminated")
    word, windows = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), defaultdict(set)
    for i, t in items:
        w = word.findall((t or "").lower())
        size = min(13, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            windows[tuple(w[k:k + size])].add(str(i))
    for i, t in enumerate(TEXTS):
        w, hit, of = word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    of |= windows[tuple(w[k:k + size])]
        assert got[i] == (len(w), len(hit), sorted(of), len(hit) > 0 and 20 * len(hit) >= len(w))
    none = decontamination.find_contamination(docs, spark.createDataFrame([], "item_id long, text string"))
    assert none.where("n_hit > 0").count() == 0 and none.count() == docs.count()


@pytest.mark.parametrize("limit", [3_000, 1_000_000])
def test_shards_stay_within_their_limit(docs, empty, limit):
    many = docs.unionByName(docs.where("doc_id = 6").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(20)))).drop("n"))
    rows = sharding.assign_shards(many, limit).collect()
    sizes = defaultdict(list)
    for r in rows:
        sizes[r["shard"]].append(len((r["text"] or "").encode()))
    assert len(rows) == many.count()
    assert all(sum(s) <= limit or len(s) == 1 for s in sizes.values())
    assert sharding.assign_shards(empty, limit).count() == 0


def test_copies_of_a_large_row_get_shards_of_their_own(spark):
    row = (1, "x" * 40, "a name taken by nobody else")
    frame = spark.createDataFrame([row] * 3, "doc_id long, text string, _bits string").repartition(3)
    got = sharding.assign_shards(frame, 64).collect()
    assert len({r["shard"] for r in got}) == 3 and {(r["shard_bytes"], r["shard_rows"]) for r in got} == {(40, 1)}
    many = spark.createDataFrame([row] * 50, frame.schema).repartition(4)
    assert all(r["count"] <= 2 for r in sharding.assign_shards(many, 100).groupBy("shard").count().collect())


def test_columns_with_any_names_survive(spark):
    frame = spark.createDataFrame([(i, "same line\nown " + str(i), "a", "b", "c") for i in range(12)],
                                  "doc_id long, text string, _lost string, owner string, line string")
    got = line_dedup.drop_common_lines(frame).collect()
    assert {(r["text"], r["_lost"], r["owner"], r["line"], r["n_dropped"]) for r in got} == {(f"own {i}", "a", "b", "c", 1) for i in range(12)}


def test_common_lines_need_no_python_workers(spark):
    texts = [f"Éclair  MENU\nown {i}\n éclair menu\n\t\x0bÉCLAIR menu\r\n\nÉclair menu " + "\nÉclair  menu" * (i % 3) for i in range(12)]
    got = line_dedup.drop_common_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1))
    assert by_id(got, "text", "n_dropped") == {i: (f"own {i}\n", 4 + i % 3) for i in range(12)}
    assert "EvalPython" not in got._jdf.queryExecution().toString()      # their copies of the texts take an executor's memory


def test_near_duplicates_equal_all_pairs(spark, empty):
    texts = list(TEXTS)
    for i in range(120):      # families of copies whose members may be linked only through others
        texts.append(edited(prose(120, 300 + i % 6), RNG.integers(0, 120, RNG.integers(0, 4)), f"w{i}"))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for _ in range(4):
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert by_id(ngram_join.near_duplicates(frame), "n_shingles", "component") == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert ngram_join.near_duplicates(empty).count() == 0


def test_near_duplicates_with_null_and_repeated_keys(spark):
    text = prose(100, 900)
    near, other = text + " more", prose(100, 901)
    rows = [(None, text), (None, text), (7, near), (7, near), (7, other), (9, other), (None, None)]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component"] or 0) for r in found) == [(0, 0), (0, 7), (0, 7), (7, 7), (7, 7), (7, 7), (9, 7)]


def test_signature_tree_loses_no_pair():
    sets = [set(RNG.choice(300, RNG.integers(20, 60), replace=False)) for _ in range(60)]
    sets += [set(list(s)[2:]) for s in sets]
    bits = np.zeros((len(sets), 128), np.uint8)
    for i, s in enumerate(sets):
        for x in s:
            bits[i, x % 1024 // 8] |= 1 << x % 8
    sizes = np.array([len(s) for s in sets])
    tree = ngram_join.SignatureTree(sizes, sizes, bits.view(np.uint64), 80)
    found = {frozenset((int(i), int(j))) for a, b in tree.pairs() for i, j in zip(a, b)}
    assert {frozenset((i, j)) for i in range(120) for j in range(i) if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])} <= found


def test_signature_tree_finds_pairs_in_the_group_of_their_first_shared_shingle():
    sets = [set(range(i, i + 60)) for i in range(0, 40, 2)]
    bits = np.concatenate([ngram_join.bitmap(np.array(sorted(s), np.uint64), ngram_join.SIGNATURE)[None] for s in sets])
    found = set()
    for shingle in range(2, 96):                     # those that two sets or more hold
        held = [i for i, s in enumerate(sets) if shingle in s]
        ahead = np.array([sum(x >= shingle for x in sets[i]) for i in held])
        tree = ngram_join.SignatureTree(np.full(len(held), 60), ahead, bits.view(np.uint64)[held], 80)
        found |= {frozenset((held[i], held[j])) for a, b in tree.pairs() for i, j in zip(a, b)}
    assert found == {frozenset((i, j)) for i in range(20) for j in range(i) if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])}


def test_long_signatures_bound_the_overlap():
    for size, shared in [(600, 500), (3000, 100), (3000, 2900), (9000, 8000)]:
        numbers = RNG.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
        a, b = np.unique(numbers[:size]), np.unique(numbers[size - shared:2 * size - shared - size // 10])
        most = ngram_join.most_overlap(ngram_join.long_signature(a), len(a), ngram_join.long_signature(b), len(b))
        assert len(np.intersect1d(a, b)) <= most <= min(len(a), len(b))
        assert shared > 100 or most < 0.8 * size          # sets with little in common are told apart
    assert ngram_join.long_signature(np.arange(512, dtype=np.uint64)) is None


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (41, 50), (7, 7)]
    got = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 31)} | {41: 40, 50: 40}


def test_pipeline_keeps_one_row_of_each_group(spark):
    text, clean = prose(100, 910), prose(100, 911)
    rows = [(1, text)] * 2 + [(None, text + " more")] * 2 + [(None, clean)] * 3 + [(2, None), (2, None), (3, "short"), (3, prose(80, 912))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, text), (None, clean), (2, None), (2, None), *rows[-2:]], key=str)


def test_archive_of_pages_without_an_id(spark, tmp_path):
    pages = spark.createDataFrame([(None, "u", "x" * 2000), (4, "u", "x" * 2000), (None, None, None)], "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = queries.archive_pages(spark, str(tmp_path)).collect()
    assert sorted(((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in got), key=str) == sorted(
        [(4, 2000, "response", None), (None, 2000, "revisit", 4), (None, 0, "response", None)], key=str)


def test_pipeline_keeps_clean_documents(spark, data_root):
    out = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert {"doc_id", "text", "lang", "source", "n_chars", "n_tokens", "ids", "decoded"} == set(out.columns)
    before = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).count()
    assert 0.5 * before < out.count() < before
