"""Near-duplicate documents by BagMinHash.

A text is a bag of shingles (runs of five words), each with its number of occurrences. Every
shingle drives Poisson processes over its weight, cut into levels that double in width; points
fall on the components of a signature, and each component keeps its first point. Two bags agree
on a component with a probability equal to their weighted Jaccard similarity. Processes stop as
soon as they can no longer lower any component, so a signature costs little more than one point for
each shingle. Bands of the signature put texts into buckets, whose bags are then compared exactly:
first each with one text of its bucket, which settles most, then all with each other in the buckets
whose texts are still in different classes. Many texts with a common template need the second step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.common import cleared, prepare_workers, save
from tickline.llm.components import components
from tickline.llm.segments import portions
from tickline.plans.sizing import broadcast_if_small

SHINGLE, SIMILARITY = 5, 0.8
#: With 24 bands of 4, a pair at the threshold shares no band once in 300,000 cases.
BANDS, ROWS = 24, 4
SALTS = 8
#: Hashes of texts or buckets that are sent to every task rather than joined by a shuffle of all rows (at most).
SMALL = 1_000_000
#: Larger groups are compared block by block, so that no task holds more than two blocks.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 500_000
_COLUMNS = 1024  # shingles that a comparison of many texts holds at once
_PORTION = 1 << 19  # bytes of text whose shingles are made at once
_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(5).integers(1, 1 << 63, 256).astype(np.uint64)
_CODES[65:91] = _CODES[97:123]  # A-Z count as a-z
_IN_WORD = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of the texts in order, and the number of words of each text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, "<i8", len(texts) + 1, 8 * texts.offset)
    codes = np.frombuffer(data or b"", np.uint8)[at[0]:at[-1]]
    at = at - at[0]
    inside = _IN_WORD[codes]
    before, after = np.roll(inside, 1), np.roll(inside, -1)
    before[at[:-1][at[:-1] < len(codes)]] = False
    after[at[1:][at[1:] > 0] - 1] = False
    first, last = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
    up, down = _powers(1 << max(20, len(codes).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[codes] * up[:len(codes)])))
    return mix((sums[last + 1] - sums[first]) * down[first]), np.diff(np.searchsorted(first, at))


def bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, hash and number of occurrences of every distinct shingle.

    A text of fewer than five words is one shingle, one without words has none.
    """
    words, sizes = word_hashes(texts)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    left = ends[owner] - np.arange(len(words)) if len(words) else np.zeros(0, np.int64)
    length = np.minimum(sizes, SHINGLE)[owner]
    start = np.flatnonzero(left >= length)
    h = length[start].astype(np.uint64)
    for i in range(SHINGLE):
        on = i < length[start]
        h[on] = mix(h[on] * np.uint64(_BASE) + words[start[on] + i])
    owner = owner[start]
    _, index, counts = np.unique(h ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    return owner[index], h[index], counts


def signatures(owner: np.ndarray, shingle: np.ndarray, count: np.ndarray, n: int, size: int = BANDS * ROWS) -> np.ndarray:
    """The BagMinHash signature (``n`` x ``size`` first points) of each bag."""
    first = np.full(n * size, np.inf)
    top = np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64)
    item = np.repeat(np.arange(len(count)), top + 1)  # one process for each level range that the weight reaches
    level = np.arange(len(item)) - np.repeat(np.cumsum(top + 1) - top - 1, top + 1)
    width = np.where(level < 2, 1, 1 << np.maximum(level - 1, 0)).astype(np.int64)
    below = np.where(level == 0, 0, width)  # levels under the range (level 1 covers the second unit)
    seed = mix(shingle[item] + mix(level.astype(np.uint64) + np.uint64(77)))
    owner, weight = owner[item], count[item]
    x = np.zeros(len(item))
    step = 0
    while len(x):
        step += 1
        random = mix(seed + np.uint64(step * _BASE % (1 << 64)))
        x = x - np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / width
        other = mix(random + np.uint64(1))
        place = owner * size + ((other >> np.uint64(40)) % np.uint64(size)).astype(np.int64)
        mark = below + 1 + ((other & np.uint64(0xFFFFFFFF)).astype(np.int64) % width)
        good = mark <= weight
        np.minimum.at(first, place[good], x[good])
        on = x < first.reshape(n, size).max(1)[owner]
        seed, owner, weight, width, below, x = (a[on] for a in (seed, owner, weight, width, below, x))
    return first.reshape(n, size)


def similarities(a: pa.Array, b: pa.Array) -> np.ndarray:
    """The weighted Jaccard similarity of the bags of each pair of texts."""
    (own_a, h_a, n_a), (own_b, h_b, n_b) = bags(a), bags(b)
    key_a, key_b = (h ^ mix(o.astype(np.uint64) + np.uint64(1)) for o, h in ((own_a, h_a), (own_b, h_b)))
    _, i, j = np.intersect1d(key_a, key_b, assume_unique=True, return_indices=True)
    common = np.bincount(own_a[i], np.minimum(n_a[i], n_b[j]), len(a))
    total = np.bincount(own_a, n_a, len(a)) + np.bincount(own_b, n_b, len(a))
    return common / np.maximum(total - common, 1)


def alike(texts: pa.Array) -> np.ndarray:
    """Whether each text is at least ``SIMILARITY`` alike to each other one (a square matrix)."""
    n, owners, elements = 0, [], []
    for part in portions(pa.RecordBatch.from_arrays([texts], ["text"]), _PORTION, 0):
        owner, shingle, count = bags(part.column(0))
        item = np.repeat(np.arange(len(count)), count)
        nth = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
        owners.append((owner[item] + n).astype(np.int32))
        # With every occurrence as an element of its own, bags are sets.
        elements.append(mix(shingle[item] + mix(nth.astype(np.uint64))))
        n += len(part)
    owner, element = np.concatenate(owners), np.concatenate(elements)
    order = np.argsort(element)
    element = element[order]
    seen = np.diff(np.flatnonzero(np.append(True, element[1:] != element[:-1])), append=len(element))
    row = owner[order[np.repeat(seen > 1, seen)]]
    seen = seen[seen > 1]
    ends = np.append(0, np.cumsum(seen))
    common = np.zeros((n, n), np.float32)
    for first in range(0, len(seen), _COLUMNS):
        some = seen[first:first + _COLUMNS]
        held = np.zeros((n, len(some)), np.float32)
        held[row[ends[first]:ends[first + len(some)]], np.repeat(np.arange(len(some)), some)] = 1
        common += held @ held.T
    total = np.bincount(owner, minlength=n)
    np.fill_diagonal(common, 0)
    out = np.zeros((n, n), bool)
    for i in range(0, n, 128):  # a whole matrix of quotients would take eight times the memory of the result
        some = common[i:i + 128]
        out[i:i + 128] = some / np.maximum(total[i:i + 128, None] + total - some, 1) >= SIMILARITY
    return out


def linked_names(names: np.ndarray, links: np.ndarray) -> np.ndarray:
    """The pairs of different ``names`` (rows of numbers) that any of the ``links`` between their bearers joins, each once."""
    distinct, which = np.unique(names, axis=0, return_inverse=True)
    order = np.argsort(which.ravel(), kind="stable")
    starts = np.searchsorted(which.ravel()[order], np.arange(len(distinct)))
    met = np.logical_or.reduceat(links[order], starts, axis=0)
    met = np.logical_or.reduceat(met[:, order], starts, axis=1)
    return distinct[np.stack(np.nonzero(np.triu(met, 1)))]


def _text_key():
    """128 bits that stand for a text."""
    text = F.coalesce("text", F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


_KEY = "struct<a:long,b:long>"


def bucket_members(signed: DataFrame) -> DataFrame:
    """``key``, ``size`` and ``bucket`` of every text in every bucket that it shares with another text."""
    # Most buckets hold one text, so they are dropped before texts are dealt by them.
    shared = save(signed.select(F.explode("buckets").alias("bucket"), F.col("key.a").alias("a")).groupBy("bucket")
                  .agg(F.min("a").alias("low"), F.max("a").alias("high")).filter("low != high").select("bucket"), "shared")
    return save(signed.groupBy("key").agg(F.first("buckets").alias("buckets"), F.first("size").alias("size"))
                .select("key", "size", F.explode("buckets").alias("bucket")).join(broadcast_if_small(shared, SMALL), "bucket", "left_semi")
                .select("key", "size", "bucket"), "buckets")


def hub_pairs(banded: DataFrame) -> DataFrame:
    """Each text (``a``, ``b``) with the first or the last text of each of its buckets."""
    hubs = banded.groupBy("bucket").agg(F.min("key").alias("low"), F.max("key").alias("high")) \
        .select("bucket", F.when(F.col("bucket") % 2 == 0, F.col("low")).otherwise(F.col("high")).alias("hub"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    members = banded.withColumn("salt", F.pmod(F.col("key.a"), F.lit(SALTS)).cast("int"))
    return save(members.join(hubs, ["bucket", "salt"]).filter(F.col("key") != F.col("hub"))
                .select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b")).distinct(), "pairs")


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` whose bags are at least ``SIMILARITY`` alike."""
    compared = pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a") \
        .join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(portions(b, _PORTION) for b in batches):
            close = similarities(batch.column(1), batch.column(3)) >= SIMILARITY
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2)], ["a", "b"]).filter(pa.array(close))

    return compared.select("a", "text_a", "b", "text_b").mapInArrow(verify, f"a {_KEY}, b {_KEY}")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows that are equal in the first four columns."""
    held, last = [], None
    for batch in batches:
        names = np.stack([c.to_numpy() for c in batch.columns[:4]], 1)
        cuts = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(1)) + 1), len(names)] if len(names) else [0]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if held and tuple(names[start]) != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = tuple(names[start])
    if held:
        yield pa.Table.from_batches(held)


def compare_all(members: DataFrame, texts: DataFrame, report: Callable[[pa.Table, np.ndarray], pa.RecordBatch], kind: str) -> DataFrame:
    """Compare all texts of each group with each other, every pair once.

    ``members`` has ``group`` (two longs), ``key``, ``size`` and ``component``. ``report`` gets rows with
    ``key`` and ``component`` and the matrix of their links, and returns rows of ``kind``. It should sum
    them up: the pairs of a group grow with its square.
    """
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    sizes = members.groupBy("group").agg(blocks.alias("blocks")) \
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = members.withColumn("salt", F.pmod(F.col("key.a"), F.lit(SALTS)).cast("int")).join(sizes, ["group", "salt"]) \
        .withColumn("own", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = dealt.join(texts, "key").select(
        F.col("group.a").alias("ga"), F.col("group.b").alias("gb"), F.least("own", "other").alias("i"),
        F.greatest("own", "other").alias("j"), "own", "key", "component", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            links = alike(group["text"].combine_chunks())
            own = group["own"].to_numpy()
            if group["i"][0] != group["j"][0]:  # pairs within a block are compared elsewhere
                links &= own[:, None] != own
            yield report(group, links)

    return rows.repartition("ga", "gb", "i", "j").sortWithinPartitions("ga", "gb", "i", "j").mapInArrow(compare, kind)


def joined_components(banded: DataFrame, texts: DataFrame, labels: DataFrame) -> DataFrame:
    """``key``, ``size`` and final ``component`` of all texts with links; ``labels`` has those of the first links."""
    known = save(banded.join(labels.withColumnRenamed("node", "key"), "key", "left")
                 .withColumn("component", F.coalesce("component", "key")), "known")
    # The two texts of a bucket have been compared. The same texts often meet in several buckets.
    mixed = known.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"), F.bit_xor(F.xxhash64("key")).alias("all")) \
        .filter("n > 2 and low != high").groupBy("n", "all").agg(F.min("bucket").alias("bucket")) \
        .select("bucket", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    members = known.withColumn("salt", F.pmod(F.col("key.a"), F.lit(SALTS)).cast("int")).join(mixed, ["bucket", "salt"]) \
        .select(F.struct(F.col("bucket").alias("a"), F.lit(0).cast("long").alias("b")).alias("group"), "key", "size", "component")

    def across(group: pa.Table, links: np.ndarray) -> pa.RecordBatch:
        met = linked_names(np.array([(c["a"], c["b"]) for c in group["component"].to_pylist()]), links)
        return pa.RecordBatch.from_arrays([pa.StructArray.from_arrays([side[:, 0], side[:, 1]], ["a", "b"]) for side in met], ["a", "b"])

    more = components(save(compare_all(save(members, "mixed"), texts, across, f"a {_KEY}, b {_KEY}"), "more-links"))
    return known.select("key", "size", "component").distinct() \
        .join(more.select(F.col("node").alias("component"), F.col("component").alias("joined")), "component", "left") \
        .select("key", "size", F.coalesce("joined", "component").alias("component"))


def link_counts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """``key``, ``component`` and ``n_links`` of all texts that are linked to others."""
    sizes = members.groupBy("component").agg(F.count("*").alias("n")).filter("n > 1") \
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    linked = save(members.withColumn("salt", F.pmod(F.col("key.a"), F.lit(SALTS)).cast("int")).join(sizes, ["component", "salt"])
                  .select("key", "size", "component", "n"), "linked")

    def count(group: pa.Table, links: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([group["key"].combine_chunks(), pa.array(links.sum(1).astype(np.int64))], ["key", "n_links"])

    # Links never leave a component, and one of two texts has a single link.
    counts = compare_all(linked.filter("n > 2").withColumn("group", F.col("component")), texts, count, f"key {_KEY}, n_links long") \
        .groupBy("key").agg(F.sum("n_links").alias("n_links"))
    return linked.join(counts, "key", "left").select("key", "component", F.coalesce("n_links", F.lit(1)).alias("n_links"))


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every row of ``docs``.

    Rows with the same text, and rows whose texts are linked directly or through others, form a
    class; its id is its smallest ``doc_id``. ``n_links`` counts the different texts that a row's text is
    linked to. A null text is an empty one.
    """
    with cleared():
        return _classes(docs, counted=True).select("doc_id", "class_id", "n_links")


def _classes(docs: DataFrame, counted: bool) -> DataFrame:
    """The classes with each row's text ``key`` and ``component``, which tells classes apart where ids repeat.

    Links are only ``counted`` on demand, as that compares all texts of a class with each other.
    """
    spark = docs.sparkSession
    prepare_workers(spark)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(portions(b, _PORTION) for b in batches):
            owner, shingle, count = bags(batch.column(1))
            points = signatures(owner, shingle, count, batch.num_rows).view(np.uint64).reshape(-1, BANDS, ROWS)
            keys = np.zeros(points.shape[:2], np.uint64)
            for r in range(ROWS):
                keys = mix(keys + points[:, :, r])
            keys = mix(keys + np.arange(BANDS, dtype=np.uint64))  # a bucket belongs to one band
            size = np.bincount(owner, count, batch.num_rows).astype(np.int64)
            full = size > 0
            buckets = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(full * BANDS)), pa.int32()),
                                               pa.array(keys[full].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), buckets, pa.array(size)], ["doc_id", "key", "buckets", "size"])

    signed = save(docs.select(F.col("doc_id").cast("long"), "text", _text_key().alias("key")).mapInArrow(
        sign, "doc_id long, key struct<a:long,b:long>, buckets array<long>, size long"), "signatures", keep=True)
    banded = bucket_members(signed)
    pairs = hub_pairs(banded)
    used = save(banded.select("key").distinct(), "used")
    texts = save(docs.select(_text_key().alias("key"), "text").join(broadcast_if_small(used, SMALL), "key", "left_semi")
                 .groupBy("key").agg(F.first("text").alias("text")), "texts")
    labels = components(save(verified(pairs, texts), "links"))
    members = joined_components(banded, texts, labels)
    linked = link_counts(members, texts) if counted else members.select("key", "component", F.lit(None).cast("long").alias("n_links"))
    copies = signed.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    grouped = save(copies.join(linked, "key", "left").filter("n > 1 or component is not null")
                   .withColumn("component", F.coalesce("component", "key")), "grouped", keep=True)
    classes = grouped.groupBy("component").agg(F.min("first").alias("class_id"))
    # Texts with many copies, or classes with many texts, are dealt over several tasks.
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    by_text = grouped.withColumn("salt", F.pmod(F.col("key.a"), F.lit(SALTS)).cast("int")) \
        .join(classes.select("component", "class_id", salts), ["component", "salt"]).select("key", "component", "class_id", "n_links")
    dealt = signed.select("doc_id", "key", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"))
    return dealt.join(by_text.select("*", salts), ["key", "salt"], "left") \
        .select("doc_id", "key", F.coalesce("component", "key").alias("component"),
                F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each class, one with its smallest ``doc_id``.

    Rows without an id stay, as nothing tells them apart.
    """
    with cleared():
        found = save(_classes(docs, counted=False).filter("doc_id is not null").groupBy("doc_id", "key", "component", "class_id").count(), "classes")
        # Several texts of a class can share its smallest id.
        shared = found.filter("doc_id = class_id").groupBy("doc_id", "component").agg(F.min("key").alias("first"), F.count("*").alias("n")).filter("n > 1")
        marked = save(found.join(shared.select("doc_id", "component", "first"), ["doc_id", "component"], "left")
                      .select("doc_id", F.col("key").alias("_text_key"), "count",
                              (F.col("doc_id") != F.col("class_id")) | F.coalesce(F.col("key") != F.col("first"), F.lit(False)))
                      .toDF("doc_id", "_text_key", "count", "dropped").filter("dropped or count > 1"), "marked", keep=True)
    # Few rows are marked, so ids go to the texts where they can; otherwise all texts are shuffled once.
    on = ["doc_id", "_text_key"]
    keyed = docs.withColumn("_text_key", _text_key())
    once = keyed.join(broadcast_if_small(marked.select(*on), SMALL), on, "left_anti")
    repeated = keyed.join(broadcast_if_small(marked.filter("not dropped").select(*on), SMALL), on, "left_semi").dropDuplicates(on)
    return once.unionByName(repeated).select(*docs.columns)
