"""Remove lines that many documents share, such as menus, notices and license lines."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.quality_rules import bound
from contrail.session import broadcast_if_small, materialize

SPACES = " \t\n\x0b\x0c\r"


def line_key(line: Column, min_chars: int) -> Column:
    """The hash of a line without outer white space and with A-Z in lower case; null if it is too short."""
    def hashed(key: Column) -> Column:
        ascii_only = F.octet_length(key) == F.length(key)          # for these, lower() is the same and much faster
        lower = F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, ascii_uppercase, ascii_lowercase))
        return F.when(F.length(key) >= max(min_chars, 1), F.substring(F.sha2(lower, 256), 1, 32))
    return bound(F.btrim(line, F.lit(SPACES)), hashed)


def lines_without(lines: Column, keys: Column, gone: Column) -> Column:
    """The ``lines`` whose key isn't in ``gone``, in their order.

    Keys and ``gone`` are sorted together, so that the time hardly grows faster than the number of lines.
    """
    marked = F.sort_array(F.concat(F.transform(gone, lambda k: F.struct(k.alias("key"), F.lit(-1).alias("at"))),
                                   F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at")))))

    def stay(order: Column) -> Column:
        first = F.filter(F.transform(order, lambda x, i: F.when((i == 0) | ~F.get(order, i - 1)["key"].eqNullSafe(x["key"]), i)),
                         lambda i: i.isNotNull())
        def runs(starts: Column) -> Column:                        # of equal keys; one that is gone begins with -1
            return F.flatten(F.transform(starts, lambda s, r: F.slice(
                order, s + 1, F.when(F.get(order, s)["at"] < 0, 0).otherwise(F.coalesce(F.get(starts, r + 1), F.size(order)) - s))))
        return F.sort_array(F.transform(bound(first, runs), lambda x: x["at"]))
    return F.transform(bound(marked, stay), lambda i: F.get(lines, i))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, text: str = "text",
                      key: str = "doc_id") -> DataFrame:
    """``docs`` with the lines removed whose normalised form stands in at least ``min_docs`` documents.

    Adds ``n_lines`` (before) and ``n_dropped``; the other lines keep their order and bytes.  Lines whose
    normalised form has fewer than ``min_chars`` characters always stay.

    Every row counts as a document of its own, repeated rows and repeated or null keys included.  A null
    or empty text is one empty line and becomes "".  Existing columns with the added names are replaced.

    Only line hashes are counted and joined; each text moves once, to meet the hashes that it loses.  All of it
    is Spark expressions, so that no text is copied to Python workers.
    """
    def split(text: Column) -> Column:
        return F.split(F.coalesce(text, F.lit("")), "\n")

    def keys_of(lines: Column) -> Column:
        return F.transform(lines, lambda line: line_key(line, min_chars))

    def keep_rest(text: Column, lost: Column) -> Column:
        def rest(lines: Column) -> Column:
            kept = F.when(lost.isNull(), lines).otherwise(lines_without(lines, keys_of(lines), lost))
            return bound(kept, lambda k: F.struct(F.array_join(k, "\n").alias("text"), F.size(lines).cast("long").alias("n_lines"),
                                                  (F.size(lines) - F.size(k)).cast("long").alias("n_dropped")))
        return bound(split(text), rest)

    # The other columns travel in a structure, so that their names can be any.
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names if c != text]).alias("row"), F.col(f"`{key}`").alias("owner"),
                       F.col(f"`{text}`").alias("text"))
    keys = F.array_compact(F.array_distinct(keys_of(split(F.col("text")))))
    lines = rows.select("owner", F.explode(keys).alias("line"))
    common = lines.groupBy("line").count().where(F.col("count") >= min_docs).select("line")
    common = materialize(common, "common-lines")     # a table of its own, so that the join can split a hot line
    lost = (lines.join(broadcast_if_small(common, common.count()), "line").groupBy("owner").agg(F.collect_set("line").alias("lost"))
            .withColumnRenamed("owner", "loser"))
    rest = rows.join(lost, F.col("owner").eqNullSafe(F.col("loser")), "left").select("row", keep_rest(F.col("text"), F.col("lost")).alias("rest"))
    return rest.select(*[F.col("rest.text" if c == text else f"row.`{c}`").alias(c) for c in names], "rest.n_lines", "rest.n_dropped")
