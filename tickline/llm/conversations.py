"""Repair of damaged conversations at the least cost.

A conversation should hold an optional system turn and then user and assistant turns in alternation. Each row is
kept (``K``), given another role (``R``) or deleted (``D``), and empty turns can be inserted (``I``). What a run of
rows can become is an item: the states before and after it, with its cheapest edits. Items join into longer ones, and
an agenda takes them up by cost and then by their letters, so the first to reach an item is its lightest derivation.

The rows of a conversation are cut into slices of bounded length that separate tasks repair for every state in
which they may begin; joining the slices of a conversation is the same problem again, with slices for rows.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.common import prepare_workers, save

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: A slice has up to two to this power rows.
SLICE_BITS = 12
START, SYSTEM, USER, ASSISTANT = range(4)
#: The states in which a conversation may end: empty, or after an assistant turn.
FINAL = (START, ASSISTANT)
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # by an inserted turn or a new role
_ROLES = {USER: "user", ASSISTANT: "assistant"}
#: How a slice writes its rows: the role's first letter, in upper case for a truncated text, or - for a row that must go.
MUST_GO, OTHER = "-", "x"

Edges = dict[int, list[tuple[int, int, str]]]  # from a state: the next state, the cost and the letters


def _kept_state(state: int, letter: str) -> int | None:
    """The state after a kept row, if its role may stand there."""
    if letter == "s" and state == START:
        return SYSTEM
    return _NEXT[state] if letter == {USER: "u", ASSISTANT: "a"}[_NEXT[state]] else None


@lru_cache(maxsize=64)
def _row_edges(row: str) -> Edges:
    extra = TRUNCATED_COST if row.isupper() else 0
    edges: Edges = {}
    for state in _NEXT:
        edges[state] = [(state, DELETE_COST, DELETE)]
        if row != MUST_GO:
            edges[state].append((_NEXT[state], REROLE_COST + extra, REROLE))
            kept = _kept_state(state, row.lower())
            if kept is not None:
                edges[state].append((kept, extra, KEEP))
    return edges


def lightest(layers: Sequence[Edges], start: int) -> dict[int, tuple[int, str]]:
    """The least cost, and the least letters of that cost, from ``start`` through all layers to each state.

    The agenda goes by cost, layer and letters. An edge to the next layer may cost nothing, but no edge leads
    back, so an item is final when it is taken up. Of two equally cheap derivations of an item, neither's letters
    begin with the other's, so longer items keep their order.
    """
    done: set[tuple[int, int]] = set()
    found: dict[int, tuple[int, str]] = {}
    agenda = [(0, 0, "", start)]
    while agenda and len(found) < len(_NEXT):
        cost, layer, letters, state = heapq.heappop(agenda)
        if (layer, state) in done:
            continue
        done.add((layer, state))
        heapq.heappush(agenda, (cost + INSERT_COST, layer, letters + INSERT, _NEXT[state]))
        if layer == len(layers):
            found[state] = cost, letters
            continue
        for after, more, letter in layers[layer].get(state, ()):
            if (layer + 1, after) not in done:
                heapq.heappush(agenda, (cost + more, layer + 1, letters + letter, after))
    return found


def slice_paths(rows: str) -> list[tuple[int, int, int, str]]:
    """State before, state after, cost and letters of each item over all rows of a slice."""
    layers = [_row_edges(r) for r in rows]
    return [(start, end, *best) for start in _NEXT for end, best in lightest(layers, start).items()]


#: Most conversations are short, and few of them differ in their letters.
_short_paths = lru_cache(maxsize=50_000)(slice_paths)


def best_repair(slices: Sequence[list[tuple[int, int, int, str]]]) -> tuple[int, str]:
    """The cost and the letters of the cheapest repair of a whole conversation."""
    layers = []
    for paths in slices:
        edges: Edges = {}
        for start, end, cost, letters in paths:
            edges.setdefault(start, []).append((end, cost, letters))
        layers.append(edges)
    ends = lightest(layers, START)
    return min(ends[state] for state in FINAL if state in ends)


def edited(at: Sequence[int], rows: str, letters: str) -> list[dict]:
    """The turns of the repaired conversation: the row's place, whether it is inserted, and its new role if it has one."""
    out, state, i = [], START, 0
    for letter in letters:
        place = at[min(i, len(at) - 1)]
        if letter == KEEP:
            state = _kept_state(state, rows[i].lower())
            out.append({"at": place, "inserted": False, "new_role": None})
        elif letter != DELETE:
            state = _NEXT[state]
            out.append({"at": place, "inserted": letter == INSERT, "new_role": _ROLES[state]})
        i += letter != INSERT
    return out


def in_order(messages: DataFrame) -> DataFrame:
    """All rows with their place ``at`` in the order of ``conv_id``, ``turn`` (nulls first), role and text.

    A long conversation spreads over several tasks. The result is saved.
    """
    order = ["conv_id", "turn", "role", "text"]
    return save(messages.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("at", F.monotonically_increasing_id()), "conversations")


_PATHS = "array<struct<before:int,after:int,cost:long,letters:string>>"
_SLICE = ("conv_id {0}, slice long, at array<long>, rows string, first_turn long, last_turn long, turns long, ends string, "
          f"illegal long, blank long, duplicate long, truncated long, paths {_PATHS}")
_REPAIR = ("conv_id {0}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "edits array<struct<at:long,inserted:boolean,new_role:string>>")
_LEGAL = ("su", "ua", "au")


def _read_slice(conv_id, number: int, rows: list[dict], firsts: list[int]) -> dict:
    """Faults and paths of a slice."""
    rows.sort(key=lambda r: r["at"])
    firsts = set(firsts)
    letters, faults = [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for r in rows:
        role = r["role"] if r["role"] in ("s", "u", "a") else OTHER
        fault = "blank" if r["blank"] else "duplicate" if r["at"] not in firsts else "truncated" if r["truncated"] else None
        if fault:
            faults[fault] += 1
        letters.append(role if not fault else role.upper() if fault == "truncated" else MUST_GO)
    roles = [r["role"] or " " for r in rows]
    turns = [r["turn"] for r in rows if r["turn"] is not None]
    text = "".join(letters)
    return {"conv_id": conv_id, "slice": number, "at": [r["at"] for r in rows], "rows": text,
            "first_turn": turns[0] if turns else None, "last_turn": turns[-1] if turns else None, "turns": len(set(turns)),
            "ends": roles[0] + roles[-1], "illegal": sum(a + b not in _LEGAL for a, b in zip(roles, roles[1:])), **faults,
            "paths": [dict(zip(("before", "after", "cost", "letters"), p)) for p in (_short_paths if len(text) <= 64 else slice_paths)(text)]}


def _join_slices(conv_id, slices: list[dict]) -> dict:
    slices.sort(key=lambda s: s["slice"])
    cost, letters = best_repair([[tuple(p.values()) for p in s["paths"]] for s in slices])
    dated = [s for s in slices if s["turns"]]
    # Rows of one turn can stand on both sides of a border.
    turns = sum(s["turns"] for s in dated) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(dated, dated[1:]))
    illegal = sum(s["illegal"] for s in slices) + sum(a["ends"][1] + b["ends"][0] not in _LEGAL for a, b in zip(slices, slices[1:]))
    return {"conv_id": conv_id, "gaps": dated[-1]["last_turn"] - dated[0]["first_turn"] + 1 - turns if dated else 0,
            **{k: sum(s[k] for s in slices) for k in ("blank", "duplicate", "truncated")}, "illegal": illegal, "cost": cost, "audit": letters,
            "edits": edited([a for s in slices for a in s["at"]], "".join(s["rows"] for s in slices), letters)}


def repair(ordered: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation of ``ordered`` (by ``in_order``).

    A row's first fault counts: blank (no visible character), duplicate (role and text seen earlier in the
    conversation; a null equals an empty text) or truncated (the last visible character is none of ``.!?``). Blank and
    duplicate rows must go. ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles can't follow each
    other. ``audit`` has a letter for each edit and ``edits`` the turns that remain or are new. A null ``conv_id`` is a
    conversation of its own. Only letters and places of rows pass through a conversation's one task, not its texts.
    """
    spark = ordered.sparkSession
    prepare_workers(spark)
    kind = ordered.schema["conv_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit(""))
    own_slice = F.shiftright("at", SLICE_BITS)
    visible = r"[^\x20\x09-\x0D]"
    rows = ordered.select("conv_id", own_slice.alias("slice"), F.struct(
        "at", "turn", F.left("role", F.lit(1)).alias("role"), (~text.rlike(visible)).alias("blank"),
        (~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated")).alias("row"), F.lit(None).cast("long").alias("first"))
    firsts = ordered.groupBy("conv_id", F.xxhash64("role", text).alias("a"), F.xxhash64(F.lit(1), "role", text).alias("b")) \
        .agg(F.min("at").alias("at")).select("conv_id", own_slice.alias("slice"), F.lit(None).cast(rows.schema["row"].dataType), F.col("at"))
    slices = rows.union(firsts).groupBy("conv_id", "slice").agg(F.collect_list("row").alias("rows"), F.collect_list("first").alias("firsts"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([_read_slice(*r.values()) for r in batch.to_pylist()], slice_schema)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([_join_slices(*r.values()) for r in batch.to_pylist()], repair_schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    slice_schema, repair_schema = (to_arrow_schema(spark.createDataFrame([], s.format(kind)).schema) for s in (_SLICE, _REPAIR))
    parts = slices.mapInArrow(read, _SLICE.format(kind))
    return parts.groupBy("conv_id").agg(F.collect_list(F.struct(*parts.columns[1:])).alias("slices")).mapInArrow(join, _REPAIR.format(kind))


def repaired_turns(ordered: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (at, number), ``role`` and ``text`` of every turn after the repair."""
    edits = repairs.select(F.posexplode("edits").alias("number", "edit")).select("number", "edit.*")
    return ordered.join(edits, "at").select(
        "conv_id", F.struct("at", "number").alias("place"), F.coalesce("new_role", "role").alias("role"),
        F.when(F.col("inserted"), "").otherwise(F.coalesce("text", F.lit(""))).alias("text"))


def text_hashes(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines. A task streams through them and holds one batch."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running = None, None
        for batch in batches:
            ids, hashes = [], []
            for conv_id, line in zip(*(c.to_pylist() for c in batch.columns)):
                if running is None or conv_id != last:
                    if running:
                        ids.append(last)
                        hashes.append(running.hexdigest())
                    last, running = conv_id, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.types[0]), pa.array(hashes, pa.string())], ["conv_id", "sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([last], batch.schema.types[0]), pa.array([running.hexdigest()])], ["conv_id", "sha256"])

    lines = turns.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line") \
        .mapInArrow(digest, f"conv_id {kind}, sha256 string")
