"""Token ids as flat binary files that training jobs can memory-map.

A written folder holds, for each partition of the documents in ascending ``doc_id`` order:

* ``<part>.bin``: the token ids of its documents, one after the other, as little-endian
  unsigned integers (16 bits when the vocabulary allows it, else 32);
* ``<part>.idx``: for each document and for the end, the 64-bit position of its first id;
* ``<part>.doc``: the 64-bit ``doc_id`` of each document (``NO_ID`` for null).

``manifest`` (Parquet) lists the parts of successful tasks with their sizes. Running sums over
it give each part's base, so no task needs to know what the others wrote. A retried task
writes files under a new name; only those that the manifest names count.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.llm.common import file_system, prepare_workers
from tickline.llm.segments import SPACE, Recent, cut, joined, listed

NO_ID = -(2 ** 63)
#: Kinds of bytes: ASCII letters, digits, punctuation and white space; others are 0.
LETTER, DIGIT, MARK, BLANK = 1, 2, 3, 4
_KINDS = np.array([BLANK if b == SPACE or 9 <= b <= 13 else 0 if b < 33 or b > 126 else LETTER if chr(b).isalpha()
                   else DIGIT if chr(b).isdigit() else MARK for b in range(256)], np.uint8)
#: ASCII white space and control characters, and first bytes of other white space in UTF-8.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(33), 127, 0xC2, 0xE1, 0xE2, 0xE3])
_LATIN, _TIMES, _DIVIDED, _APOSTROPHE = 0xC3, 0x97, 0xB7, 0x27
#: One run of letters (ASCII or Latin-1), digits or punctuation, with a space before it or not.
_ONE_RUN = re.compile(rb" ?(?:(?:[A-Za-z]|\xC3[^\x97\xB7])+|[0-9]+|[!-/:-@\[-`{-~]+)")


def _sure_cuts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where a byte-level pre-tokenizer begins a new piece, whatever else the texts hold.

    It does so between letters, digits and punctuation (but for an apostrophe before letters), at
    white space after them, and at the last white space before anything visible. Only a space stays with what
    follows it.
    """
    kind = _KINDS[codes]
    lead = np.flatnonzero(codes[:-1] == _LATIN)
    lead = lead[(codes[lead + 1] != _TIMES) & (codes[lead + 1] != _DIVIDED)]
    kind[lead] = kind[lead + 1] = LETTER
    blank = kind == BLANK
    before_visible = blank[:-1] & ~_MAY_BE_SPACE[codes[1:]] & ~ends[:-1]
    start = np.zeros(len(codes), bool)
    start[:-1] = before_visible
    start[1:] |= before_visible & (codes[:-1] != SPACE)
    start[1:] |= (kind[:-1] != kind[1:]) & (kind[:-1] > 0) & (kind[1:] > 0) & ~blank[:-1] & (codes[:-1] != _APOSTROPHE)
    return start


def _byte_letters() -> dict[int, str]:
    """The character by which a byte-level vocabulary writes each byte: itself if it is visible,
    else the next one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(visible)]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class SegmentEncoder:
    """Encodes texts with a ``tokenizers`` file, each distinct word of a batch once.

    Texts are cut only where a byte-level pre-tokenizer always cuts, so the segments have the same
    ids alone as in their text. Texts that hold an added token, such as ``<|endoftext|>``, and those of
    other tokenizers are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.in_segments = self.tokenizer.normalizer is None and isinstance(
            self.tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
        self.letters = _byte_letters() if self.in_segments else {}
        self.added = self._added()
        self.recent = Recent()

    def _added(self, special: bool = True) -> str:
        """A pattern of the added tokens, with special ones or without."""
        return "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values() if special or not t.special)

    def read_special_as_text(self) -> None:
        """From now on the strings of special tokens are plain text."""
        self.tokenizer.encode_special_tokens = True
        self.added = self._added(special=False)

    def _tokenize(self, piece: str) -> bytes:
        return array(self.code, [t.id for t in self.tokenizer.model.tokenize(piece)]).tobytes()

    def _segments(self, segments: list[bytes]) -> list[bytes]:
        """The ids of each segment."""
        split, space = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.letters.get(SPACE)
        out = []
        for s in segments:
            if not _ONE_RUN.fullmatch(s):
                out.append(b"".join([self._tokenize(p) for p, _ in split(s.decode())]))
            elif s.isascii():
                out.append(self._tokenize(s.decode().replace(" ", space)))
            else:
                out.append(self._tokenize(s.decode("latin-1").translate(self.letters)))
        return out

    def _whole(self, texts: pa.Array) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of whole texts as bytes of ``dtype``."""
        if not self.in_segments:
            return self._whole(texts)
        cuts = cut(texts, _sure_cuts)
        ids = self.recent.results(listed(cuts.distinct), self._segments)
        data, at = joined(ids, cuts)
        out = [bytes(data[a:b]) for a, b in zip(at[:-1], at[1:])]
        if self.added:
            holds = np.flatnonzero(pc.match_substring_regex(texts, self.added).fill_null(False).to_numpy(zero_copy_only=False))
            for i, whole in zip(holds, self._whole(texts.take(pa.array(holds)))):
                out[i] = whole
        return out


@lru_cache(maxsize=2)
def _encoder(path: str) -> SegmentEncoder:
    """One encoder for all tasks of a Python worker."""
    return SegmentEncoder(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``) and write the files to ``folder``.

    Each document ends with ``end_id``; a null text is an empty one. Rows that share a doc_id
    are all written, ordered by text. ``folder`` must be on storage that all executors share.
    """
    prepare_workers(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        store, root = file_system(folder)
        store.create_dir(root)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        position, n_docs = 0, 0
        with store.open_output_stream(f"{root}/{name}.bin") as ids_file, \
                store.open_output_stream(f"{root}/{name}.idx") as offsets_file, \
                store.open_output_stream(f"{root}/{name}.doc") as docs_file:
            offsets_file.write(np.zeros(1, "<i8").tobytes())
            for batch in batches:
                lengths = []
                for ids in encoder.encode(batch.column(1)):
                    ids_file.write(ids + end)
                    lengths.append(len(ids) // encoder.dtype.itemsize + 1)
                ends = position + np.cumsum(np.array(lengths, "<i8"))
                offsets_file.write(ends.astype("<i8").tobytes())
                docs_file.write(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
                                .astype("<i8").tobytes())
                if lengths:
                    position, n_docs = int(ends[-1]), n_docs + len(lengths)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int64()), "name": [name],
            "id_bytes": pa.array([encoder.dtype.itemsize], pa.int32()),
            "n_docs": pa.array([n_docs], pa.int64()), "n_tokens": pa.array([position], pa.int64())})

    ordered = docs.select(F.col("doc_id").cast("long"), "text") \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, "part long, name string, id_bytes int, n_docs long, n_tokens long") \
        .write.parquet(f"{folder}/manifest")


def _mapped(store: fs.FileSystem, path: str) -> pa.NativeFile:
    return pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)


def read_token_files(spark: SparkSession, folder: str, docs_per_batch: int = 1000) -> DataFrame:
    """One row per document of a written folder: its id, place, number of ids and their crc32.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` covers the document's ids
    as little-endian unsigned 32-bit integers.
    """
    parts = spark.read.parquet(f"{folder}/manifest").filter("n_docs > 0")
    # One row per file: the running sum needs no more than the list of files.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            path, n, width = f"{root}/{part['name']}", part["n_docs"], part["id_bytes"]
            with _mapped(store, f"{path}.bin") as ids_file, _mapped(store, f"{path}.idx") as idx, \
                    _mapped(store, f"{path}.doc") as doc:
                for first in range(0, n, docs_per_batch):
                    count = min(docs_per_batch, n - first)
                    at = np.frombuffer(idx.read_at(8 * (count + 1), 8 * first), "<i8")
                    names = np.frombuffer(doc.read_at(8 * count, 8 * first), "<i8")
                    ids = np.frombuffer(ids_file.read_at(int(at[-1] - at[0]) * width, int(at[0]) * width),
                                        f"<u{width}").astype("<u4")
                    cuts = at - at[0]
                    crcs = [zlib.crc32(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(names, mask=names == NO_ID),
                        "start": pa.array(part["base"] + at[:-1]),
                        "n_tokens": pa.array(np.diff(at)), "ids_crc32": pa.array(crcs, pa.int64())})

    return parts.repartition(max(1, parts.count())) \
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
