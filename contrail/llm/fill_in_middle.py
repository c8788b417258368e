"""Rearrange documents so that a model learns to fill a gap from the text on both of its sides.

A text is cut at two random characters into prefix, middle and suffix, and the middle moves to the end.
One regular expression per row does the cut: its counted, possessive groups take exactly as many characters
as were drawn, so that the match never tries anything twice, and the replacement puts the parts in order.
Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 1000                       # characters counted at a time
PLAIN_PERCENT, SPM_PERCENT = 10, 20
ADDED = ("form", "characters", "prefix_chars", "middle_chars")


def count_characters(text: Column) -> Column:
    """The number of code points, counted in blocks so that a long text never becomes a long array."""
    block = F.lit(f"(?s).{{{BLOCK}}}+")
    rest = F.regexp_replace(text, block, F.lit(""))
    return (BLOCK * F.regexp_count(text, block).cast("long") + F.regexp_count(rest, F.lit("(?s)."))).cast("long")


def _draw(key: Column, seed: int, index: int) -> Column:
    """The ``index``-th of eight random 32-bit numbers that belong to a key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * index + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 1,
                   plain_percent: int = PLAIN_PERCENT, spm_percent: int = SPM_PERCENT) -> DataFrame:
    """``docs`` with each text rearranged, and how: ``form``, ``characters``, ``prefix_chars``, ``middle_chars``.

    ``form`` is "psm" (prefix, suffix, middle), "spm" (suffix, prefix, middle) or "plain" for texts left as
    they are: ``plain_percent`` of all, empty ones and those that hold one of the markers.  ``spm_percent``
    is the share of "spm" among the others.  Plain texts have null ``prefix_chars`` and ``middle_chars``.

    All draws depend on ``seed`` and the row's key alone, so repeated rows, equal keys and null keys get
    equal draws.  A null text becomes "".  Existing columns with the added names are replaced.
    """
    original = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    key_column = F.col(f"`{key}`")
    marked = original.contains(PREFIX) | original.contains(SUFFIX) | original.contains(MIDDLE)
    plain = (original == "") | marked | (_draw(key_column, seed, 2) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(_draw(key_column, seed, 3) % 100 < spm_percent, "spm").otherwise("psm")

    # The other columns travel in a structure, so that their names can be any.
    kept = [c for c in docs.columns if c not in ADDED]
    row = F.struct(*[F.col(f"`{c}`") for c in kept if c != text])
    drawn = docs.select(row.alias("row"), original.alias("text"), form.alias("form"), count_characters(original).alias("characters"),
                        _draw(key_column, seed, 0).alias("first"), _draw(key_column, seed, 1).alias("second"))
    first, second = (F.col(c) % (F.col("characters") + 1) for c in ("first", "second"))
    cut = drawn.select("row", "text", "form", "characters", F.least(first, second).alias("start"), F.abs(first - second).alias("length"))

    parts = F.concat(F.lit("(?s)^(.{"), F.col("start"), F.lit("}+)(.{"), F.col("length"), F.lit("}+)(.*+)"))
    order = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    moved = F.col("form") != "plain"
    rearranged = F.when(moved, F.regexp_replace("text", parts, order)).otherwise(F.col("text"))
    return cut.select(*[(rearranged if c == text else F.col(f"row.`{c}`")).alias(c) for c in kept], "form", "characters",
                      F.when(moved, F.col("start")).alias("prefix_chars"), F.when(moved, F.col("length")).alias("middle_chars"))


def restore(text: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` was given, from its output and form."""
    psm = F.regexp_replace(text, F.lit(f"(?s)^{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)"), F.lit("$1$3$2"))
    spm = F.regexp_replace(text, F.lit(f"(?s)^{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)"), F.lit("$2$3$1"))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(text)
