"""Rule-based quality filter whose rules run as a short-circuit cascade.

Every rule is a Spark expression over the text.  A sample tells how much each rule costs and how many
documents it rejects; the rules then run in order of rejections per cost, and a document that one rule
rejects never reaches the dearer ones.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 2000
MIN_WORDS = 50            # shorter texts are rejected
SYMBOLS = "#*$%&|<>"
_SPACE = r" \t-\r"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The text's words: runs of anything but ASCII white space."""
    return F.filter(F.split(text, f"[{_SPACE}]+"), lambda w: w != "")


def count_repeat_words(words: Column) -> Column:
    """How many words lie in a 3-word window that stands twice or more in ``words``, its first place included."""
    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        def repeated(order: Column) -> Column:
            same = lambda x, i: (F.get(order, i - 1)["h"] == x["h"]) | (F.get(order, i + 1)["h"] == x["h"])
            return F.array_sort(F.transform(F.filter(order, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["i"]))
        def width(at: Column) -> Column:     # each window covers up to three words that the next doesn't
            return F.aggregate(F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))),
                               F.lit(0), lambda total, n: total + n)
        return bound(bound(placed, repeated), width)

    windows = F.transform(F.slice(words, 3, F.greatest(F.size(words), F.lit(1))),
                          lambda w, i: F.xxhash64(F.get(words, i), F.get(words, i + 1), w))
    count = lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found))
    return bound(windows, count).cast("long")


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts over whole texts: words, characters in words, symbols, repeated lines and repeated words."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{_SPACE}]"))
    word_statistics = bound(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), count_repeat_words(words).alias("n_repeat_words")))
    return {
        "words": word_statistics,
        "word_chars": F.length(F.regexp_replace(text, f"[{_SPACE}]+", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    found = text_statistics(F.coalesce(F.col(text), F.lit("")))
    both = "word_statistics"
    while both in docs.columns:                          # a name of its own for the pair that is counted together
        both += "_"
    out = docs.withColumns({both: found.pop("words"), **found})
    return out.withColumns({name: F.col(both)[name] for name in ("n_words", "n_repeat_words")}).drop(both)


def text_rules(text: Column, min_words: int = MIN_WORDS) -> dict[str, Column]:
    """Rules that read the text itself; true rejects.  Their thresholds leave ordinary prose a wide margin."""
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    return {
        "symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")) * 50 > F.length(text),
        "shouting": F.length(F.regexp_replace(text, r"\P{Lu}+", "")) * 2 > F.greatest(letters, F.lit(1)),
        "few_letters": letters * 2 < F.length(text),
        "separators": F.size(F.split(text, r" [|•·] ")) * 15 > F.size(F.split(text, f"[{_SPACE}]+")) + 30,
        "repeated_lines": bound(F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{_SPACE}]")),
                                lambda x: (F.size(x) > 5) & (F.size(F.array_distinct(x)) * 2 < F.size(x))),
        "repeated_words": bound(words_of(text), lambda w: (F.size(w) < min_words) | (count_repeat_words(w) * 2 > F.size(w))),
    }


def order_rules(docs: DataFrame, rules: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on a sample of about ``sample_rows`` documents.

    A rule's cost is the time of a job that applies it, less that of a job that only reads the sample.  The
    sample only settles the order; the verdict is the same in any order.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    sample = docs.sample(share, seed=1).repartition(tasks).cache()

    def run(condition: Column) -> tuple[int, float]:
        counted, times = sample.agg(F.count_if(condition)), []
        for _ in range(3):                               # the first also compiles the expression
            start = time.perf_counter()
            found = counted.first()[0]
            times.append(time.perf_counter() - start)
        return found, min(times)

    _, idle = run(F.col(docs.columns[0]).isNull())
    worth = {}
    for name, rejects in rules.items():
        rejected, seconds = run(rejects)
        worth[name] = (rejected + 0.5) / max(seconds - idle, 0.001)
    sample.unpersist()
    return sorted(rules, key=lambda name: -worth[name])


def cascade(rules: dict[str, Column], order: list[str]) -> Column:
    """The name of the first rule that rejects, or null; later rules aren't evaluated."""
    verdict = F
    for name in order:
        verdict = verdict.when(rules[name], F.lit(name))
    return verdict


def apply_rules(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``rejected_by``: the rule that rejects the document, or null if it passes them all.

    Texts with fewer than ``min_words`` words are rejected, null and empty ones too unless it is 0.  Repeated
    rows get the same verdict, though a document that breaks several rules may name another of them in the
    next run.  An empty table stays empty; an existing column named ``rejected_by`` is replaced.
    """
    rules = text_rules(F.coalesce(F.col(text), F.lit("")), min_words)
    order = order_rules(docs.select(text), rules)
    return docs.withColumn("rejected_by", cascade(rules, order))
