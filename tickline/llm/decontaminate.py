"""Finding benchmark passages in documents with a prefix-filtered set join.

A benchmark item gives one window for each run of ``WINDOW`` consecutive words (all its words if
it has fewer). A document contains a window only if it contains every shingle of it, so it is
enough to join on one: the window's rarest. Its position in the window fixes where the window
would have to lie in the document, and the words there decide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.llm.common import save
from tickline.llm.words import words
from tickline.plans.sizing import broadcast_if_small

WINDOW = 10
#: Words of a shingle; items with fewer words are one shingle.
SHINGLE = 3


def _doc() -> Column:
    """A document: its id and a hash of its text, so that rows which repeat an id stay apart."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """The distinct windows (``window_id``, ``win``) of all items and the items that have each."""
    rows = items.select("item_id", words(F.col("text")).alias("w")).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    rows = rows.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, size))).alias("win"))
    return rows.groupBy("win").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")) \
        .withColumn("window_id", F.monotonically_increasing_id())


def _shingles(array: Column, size: int) -> Column:
    """A hash of each run of ``size`` words."""
    at = F.sequence(F.lit(0), F.size(array) - size)
    return F.when(F.size(array) >= size, F.transform(
        at, lambda i: F.xxhash64(F.lit(size), *(F.get(array, i + k) for k in range(size)))))


def split(docs: DataFrame) -> DataFrame:
    """Each document (``doc``) with its words (``w``)."""
    return docs.select(_doc().alias("doc"), words(F.col("text")).alias("w"))


def window_hits(text: DataFrame, windows: DataFrame) -> DataFrame:
    """Every occurrence of a window in ``split`` documents: ``doc``, ``start`` (a word's number from 0), ``size``, ``window_id``."""
    sizes = [r[0] for r in windows.select(F.least(F.size("win"), F.lit(SHINGLE)).alias("n")).distinct().collect()]
    if not sizes:
        sizes = [SHINGLE]
    parts = [windows.filter(F.least(F.size("win"), F.lit(SHINGLE)) == n)
             .select("window_id", F.size("win").alias("size"), F.posexplode(_shingles(F.col("win"), n)).alias("offset", "key"))
             for n in sizes]
    shingles = broadcast_if_small(save(reduce(DataFrame.unionByName, parts), "shingles"))
    wanted = broadcast_if_small(shingles.select("key").distinct())
    matches = save(reduce(DataFrame.unionByName, [
        text.select("doc", F.posexplode(_shingles(F.col("w"), n)).alias("at", "key")).join(wanted, "key", "left_semi")
        for n in sizes]), "matches")
    # The rarest shingle of each window leads to its candidates; a window with one that no
    # document has cannot occur.
    counts = matches.groupBy("key").agg(F.count("*").alias("n"))
    rarest = shingles.join(counts, "key", "left").groupBy("window_id", "size") \
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key", "offset")).alias("r"), F.count("*").alias("parts")) \
        .filter("r.n > 0").select("window_id", "parts", F.col("r.key").alias("key"), F.col("r.offset").alias("first"))
    candidates = matches.join(broadcast_if_small(save(rarest, "rarest")), "key").filter("at >= first") \
        .select("doc", (F.col("at") - F.col("first")).alias("start"), "window_id", "parts")
    # Every shingle of the window must stand in its place.
    expected = candidates.join(shingles, "window_id") \
        .select("doc", "start", "size", "window_id", "parts", (F.col("start") + F.col("offset")).alias("at"), "key")
    return expected.join(matches, ["doc", "at", "key"]).groupBy("doc", "start", "size", "window_id", "parts") \
        .agg(F.count_distinct("at").alias("n")).filter("n = parts").select("doc", "start", "size", "window_id")


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """For every row of ``docs``: its words, those inside a window, and the items found.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``item_ids`` (sorted as strings) and
    ``contaminated``. A null text has no words; rows that repeat an id are judged by their texts. An item
    without an id counts for ``n_hit`` and ``contaminated``, but can't be listed.
    """
    windows = save(item_windows(items, size), "windows")
    # Splitting costs more than all else here, so the words are kept for the search, and their numbers for the result.
    text = save(split(docs).withColumn("n_words", F.size("w").cast("long")), "words")
    hits = save(window_hits(text, windows), "hits")
    covered = hits.select("doc", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("at")) \
        .distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    found = hits.select("doc", "window_id").distinct().join(broadcast_if_small(windows.select("window_id", "items")), "window_id") \
        .select("doc", F.explode("items").alias("item")).distinct() \
        .groupBy("doc").agg(F.sort_array(F.collect_list("item")).alias("item_ids"))
    return text.select("doc.doc_id", "doc", "n_words").join(covered.join(found, "doc", "left"), "doc", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def without_benchmark_text(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that contain no window of any item."""
    windows = save(item_windows(items, size), "windows")
    found = save(window_hits(split(docs), windows).select("doc").distinct(), "found")
    return docs.select(F.struct("*").alias("kept"), _doc().alias("doc")).join(broadcast_if_small(found), "doc", "left_anti").select("kept.*")
