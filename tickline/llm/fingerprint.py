"""Document fingerprints from closed syncmers.

Texts are read as sequences of words. Of all runs of ``K`` words, a closed syncmer is one whose
smallest inner run of ``S`` words (by hash) lies at its start or end. Whether a run is chosen
depends on nothing outside it, so a passage gives the same anchors wherever it stands. A fingerprint
holds all anchors of a text with their places. Anchors of two texts match by place: an anchor and
the one before it must have the same hashes and the same distance in both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.llm.common import save

K, S = 6, 2
#: Characters from U+0E00 on are words of their own: most of their scripts put no spaces between words.
WORD = r"[^\s\x{E00}-\x{10FFFF}]++|\S"
#: An anchor is one number: its hash in the lower bits, its distance from the anchor before above
#: them. Of ``K - S`` neighbouring runs at least one is chosen, so three bits hold any distance.
HASH_BITS = 28


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def fingerprint(text: Column) -> Column:
    """All anchors of a text in order; the first one's distance is its word's number from 0.

    A text of fewer than ``K`` words is one anchor, an empty one has none.
    """
    inner = K - S + 1
    covering = sorted({*range(0, inner, S), inner - 1})

    def short(hash64: Column) -> Column:
        return F.shiftrightunsigned(hash64, 64 - HASH_BITS).cast("int")

    def hashes(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(words) - S), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(S))))

    def chosen(h: Column) -> Column:
        def keep(i: Column) -> Column:
            return F.least(F.get(h, i), F.get(h, i + inner - 1)) <= F.least(*(F.get(h, i + k) for k in range(1, inner - 1)))

        def anchor(places: Column) -> Column:
            return F.transform(places, lambda at, n: F.shiftleft(at - F.coalesce(F.get(places, n - 1), F.lit(0)), HASH_BITS)
                               .bitwiseOR(short(F.xxhash64(*(F.get(h, at + k) for k in covering)))))

        return _named(F.filter(F.sequence(F.lit(0), F.size(h) - inner), keep), anchor)

    return _named(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.when(
        F.size(words) >= K, _named(hashes(words), chosen)).when(F.length(text) > 0, F.array(short(F.xxhash64(text))))
        .otherwise(F.array().cast("array<int>")))


def matches(fingerprint: Column) -> Column:
    """What another text must share for an anchor to match: its hash, the one before and their distance."""
    return F.array_distinct(F.transform(fingerprint, lambda anchor, n: F.xxhash64(
        F.get(fingerprint, n - 1).bitwiseAND((1 << HASH_BITS) - 1), anchor)))


def likeness(a: Column, b: Column) -> Column:
    """The share of the anchors of both texts that match (0 to 1), from their ``matches``; empty texts are alike."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(2 * F.size(F.array_intersect(a, b)) / total)


def as_text(fingerprint: Column) -> Column:
    """Eight hexadecimal digits for each anchor: one for its distance, seven for its hash."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda a: F.lpad(F.hex(a), 8, "0")), ""))


def following(keys: DataFrame) -> DataFrame:
    """Each distinct row of ``keys`` with the ``next`` ``doc`` (a struct that begins with the id) in ascending order.

    The first follows the last. Only ids are moved: they are dealt by range, ordered within each
    range, and the ranges are linked by their first ids.
    """
    dealt = save(keys.distinct().repartitionByRange("doc").withColumn("part", F.spark_partition_id()), "order")
    firsts = dealt.groupBy("part").agg(F.min("doc").alias("first"))
    # One row for each range.
    every = Window.orderBy("part")
    firsts = firsts.select("part", F.coalesce(F.lead("first").over(every), F.first("first").over(
        every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("after"))
    return dealt.withColumn("next", F.lead("doc").over(Window.partitionBy("part").orderBy("doc"))) \
        .join(F.broadcast(firsts), "part").select(*keys.columns, F.coalesce("next", "after").alias("next"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, the same text with its second half replaced, and compare.

    The last half (rounded down) gives way to as many characters from the start of the next
    document by ``doc_id``, or all it has. A null text is an empty one. Rows that repeat an id are
    ordered by a hash of their texts; exact copies of a row share one place.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct("doc_id", F.xxhash64(text).alias("text")).alias("doc"), text.alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    links = save(following(rows.select("doc", half.alias("half"))), "links")
    wanted = links.select(F.col("doc").alias("before"), F.col("next").alias("doc"), "half")
    # What a document gives to the one before it: its start and its fingerprint.
    given = rows.join(wanted, "doc").select(
        F.col("before").alias("doc"), F.substring("text", F.lit(1), F.col("half")).alias("head"), fingerprint(F.col("text")).alias("other")).dropDuplicates(["doc"])
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.col("head"))
    both = rows.join(given, "doc").select(
        F.col("doc.doc_id").alias("doc_id"), F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "text", "other")
    prints = F.struct(fingerprint(F.col("text")).alias("own"), fingerprint(F.col("edited")).alias("changed"), "other")

    def compared(p: Column) -> Column:
        return _named(matches(p["own"]), lambda own: F.struct(
            as_text(p["own"]).alias("fingerprint"), as_text(p["changed"]).alias("edited_fingerprint"),
            likeness(own, matches(p["changed"])).alias("near_edited"), likeness(own, matches(p["other"])).alias("near_next")))

    # Unpacked by a generator, which the optimizer does not split, so that each fingerprint is computed once.
    return both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.inline(F.transform(F.array(prints), compared)))
