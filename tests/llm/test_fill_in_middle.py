"""Documents rearranged for filling gaps: against a plain cut, and back again."""

import hashlib

from contrail.llm.fill_in_middle import fill_in_middle, restore


def plain_cut(text, key, seed=1):
    """(form, characters, prefix and middle length, output) by slicing."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", n, None, None, text
    if h[3] % 100 < 20:
        return "spm", n, a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", n, a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


TEXTS = [None, "", "x", "\n\n", "two\r\nlines three\u0085", "a $1 \\ {2} sign", "é😀 and 𝔘nicode 😀😀", "half <P a marker S>", "with <M> inside",
         "<<<PPP>>>", "long 😀 text\n" * 40_000]


def test_equals_plain_slicing_and_comes_back(spark):
    rows = [(None if i == 5 else i, t, "psm", i, "kept") for i in range(60) for t in TEXTS[:10]] + [(7, TEXTS[-1], "psm", 1, "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, start int, row string").repartition(3)
    made = fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "start", "row", "form", "characters", "prefix_chars", "middle_chars"]
    got = made.withColumn("back", restore(made["text"], made["form"])).collect()
    have = sorted(((r.doc_id, r.form, r.characters, r.prefix_chars, r.middle_chars, r.text, r.back) for r in got), key=str)
    want = sorted(((k, *plain_cut(t, k), t or "") for k, t, *_ in rows), key=str)
    assert have == want
    assert {r.row for r in got} == {"kept"} and {r.form for r in got} == {"plain", "psm", "spm"}


def test_shares_of_forms(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'some text' as text")
    count = {r.form: r["count"] for r in fill_in_middle(docs, seed=3, plain_percent=50, spm_percent=50).groupBy("form").count().collect()}
    assert abs(count["plain"] - 2000) < 200 and abs(count["spm"] - 1000) < 150


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
