"""Removes long passages that occur more than once, byte by byte.

Every position where a window of :data:`SPAN` bytes starts is covered without
listing all positions.  A window picks an anchor, the position of the least
hash near its start, so equal windows pick the same one.  Neighbouring windows
with one anchor form a run.  Runs are compared as a whole.  Those that agree
around the anchor but not throughout are cut into blocks, which are compared in
the same way, and only blocks that agree in part are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestkit.llm.bit_table import bit_table, flagged
from harvestkit.session import ensure_checkpoint_dir

SPAN = 400
# An anchor lies among this many positions from a window's start, and the bytes
# from it to the end of its last window are common to all equal windows.
REACH = 256
GRAM = 16
BLOCK = 32
# Longer texts are hashed in pieces with so many window starts each.
CHUNK_BYTES = 1 << 21
# Positions in a piece, or in short texts together, fit in these bits.
PLACE = np.uint64((1 << 24) - 1)

_random = np.random.default_rng(400)
BYTES = _random.integers(0, 1 << 64, 256, np.uint64)
ODD = _random.integers(0, 1 << 63, 16, np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(a: np.ndarray, b: np.ndarray, k: int) -> np.ndarray:
    out = a * ODD[k]
    out += b
    out ^= out >> np.uint64(32)
    out *= ODD[k + 1]
    return out


def window_hashes(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes from each position on, over as many bytes as a gram, as all windows of a
    run share, as all windows of a block share, and as a window has."""
    level, size, kept = BYTES[data], 1, {}
    for k in range(8):
        level = _mix(level[:-size], level[size:], k)
        size *= 2
        kept[size] = level if size in (GRAM, 128, 256) else None
    common = _mix(kept[128][:-GRAM], kept[128][GRAM:], 9)
    block, span = SPAN - BLOCK + 1 - 256, SPAN - 256
    return (
        kept[GRAM],
        common,
        _mix(kept[256][:-block], kept[256][block:], 10),
        _mix(kept[256][:-span], kept[256][span:], 11),
    )


def _whole(span: np.ndarray, first: np.ndarray, last: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Hash of all windows from first to last and of how they lie around what they share."""
    form = ((shared - first + REACH) * SPAN + last - first).astype(np.uint64)
    return _mix(_mix(span[first], span[last], 0), form, 2).view(np.int64)


def _pieces(data: bytes, chunk: int) -> Iterator[tuple[int, bytes]]:
    """Offset and bytes of each piece; every window starts in exactly one piece's first ``chunk`` bytes."""
    for at in range(0, max(len(data) - SPAN + 1, 1), chunk):
        yield at, data[at : at + chunk + SPAN + REACH]


def runs_of(texts: list[bytes], chunk: int = CHUNK_BYTES) -> tuple[np.ndarray, ...]:
    """Owner, place, and two hashes of each run of the texts.

    The place holds the run's first window start, how far its last one and its
    anchor lie behind it.  The first hash covers what all equal windows share,
    the second the whole run.  Only windows that start in a text's first ``chunk``
    bytes count.
    """
    sizes = np.array([len(t) for t in texts])
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    data = np.frombuffer(b"".join(texts) + bytes(SPAN + REACH), np.uint8)
    gram, common, _, span = window_hashes(data)
    n = int(sizes.sum())
    least = (gram & ~PLACE) | np.arange(len(gram), dtype=np.uint64)
    width = 1
    while width < REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    anchor = (least[:n] & PLACE).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    starts = np.flatnonzero(np.arange(n) < np.minimum(begins + sizes - SPAN + 1, begins + chunk)[owner])
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    new = np.append(True, (np.diff(starts) > 1) | (np.diff(anchor[starts]) != 0) | (np.diff(owner[starts]) != 0))
    first = starts[new]
    last = starts[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)]
    at, who = anchor[first], owner[first]
    place = (first - begins[who]) * (1 << 16) + (last - first) * (1 << 8) + at - first
    return who, place, common[at].view(np.int64), _whole(span, first, last, at)


def _chunks(texts: list[bytes], chunk: int) -> Iterator[tuple[int, int]]:
    low, held = 0, 0
    for k, t in enumerate(texts):
        if held and held + len(t) > chunk:
            yield low, k
            low, held = k, 0
        held += len(t)
    if texts:
        yield low, len(texts)


def _runs(batches: Iterator[pd.DataFrame], chunk: int) -> Iterator[pd.DataFrame]:
    for b in batches:
        pieces = [(doc, at, piece) for doc, data in zip(b["doc"], b["data"]) for at, piece in _pieces(data, chunk)]
        docs, offsets = np.array([p[0] for p in pieces], np.int64), np.array([p[1] for p in pieces], np.int64)
        texts = [p[2] for p in pieces]
        for low, high in _chunks(texts, chunk):
            who, place, common, whole = runs_of(texts[low:high], chunk)
            place = place + (offsets[low:high][who] << 16)
            yield pd.DataFrame({"doc": docs[low:high][who], "place": place, "common": common, "whole": whole})


def _blocks(batches: Iterator[pd.DataFrame], chunk: int) -> Iterator[pd.DataFrame]:
    """The asked runs of each text in blocks, with the bytes around what all windows of a block share."""
    for b in batches:
        for doc, at, data, place, often in _asked_pieces(b, chunk):
            _, _, common, span = window_hashes(np.frombuffer(data + bytes(SPAN + REACH), np.uint8))
            first = (place >> 16) - at
            last, anchor = first + (place >> 8) % 256, first + place % 256
            # Blocks are counted from the anchor, so equal windows lie in equal blocks.
            low, high = (anchor - last) // BLOCK, (anchor - first) // BLOCK
            sizes = high - low + 1
            run = np.repeat(np.arange(len(place)), sizes)
            nth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[run]
            shared = anchor[run] - nth * BLOCK
            first, last = np.maximum(first[run], shared - BLOCK + 1), np.minimum(last[run], shared)
            core = SPAN - BLOCK + 1
            yield pd.DataFrame(
                {
                    "doc": doc,
                    "first": first + at,
                    "last": last + at,
                    "common": common[shared].view(np.int64),
                    "whole": _whole(span, first, last, shared),
                    "often": often[run] > 0,
                    "before": shared - first,
                    "around": [
                        data[a:s] + data[s + core : z + SPAN]
                        for a, z, s in zip(first.tolist(), last.tolist(), shared.tolist())
                    ],
                }
            )


def _asked_pieces(rows: pd.DataFrame, chunk: int) -> Iterator[tuple[int, int, bytes, np.ndarray, np.ndarray]]:
    """Each piece with asked runs: its text's key, offset, bytes, and the runs' places and marks."""
    for doc, data, asked in zip(rows["doc"], rows["data"], rows["asked"]):
        place, often = np.array([(r["place"], r["often"]) for r in asked], np.int64).T
        nth = (place >> 16) // chunk
        for k in np.unique(nth):
            at = int(k) * chunk
            yield doc, at, data[at : at + chunk + SPAN + REACH], place[nth == k], often[nth == k]


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Removes the union of each text's repeated windows."""
    for b in batches:
        rows = []
        for data, repeated in zip(b["data"], b["repeated"]):
            if repeated is None or not len(repeated):
                rows.append((len(data), 0, 0, data))
                continue
            edges = np.array(sorted((r["first"], r["last"] + SPAN) for r in repeated))
            ends = np.maximum.accumulate(edges[:, 1])
            new = np.append(True, edges[1:, 0] > ends[:-1])
            starts, stops = edges[new, 0], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]
            kept = b"".join(data[a:z] for a, z in zip([0, *stops], [*starts, len(data)]))
            rows.append((len(data), len(data) - len(kept), len(starts), kept))
        found = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        found.insert(0, "id", b["id"].to_numpy())
        yield found


def repeated_runs(texts: DataFrame, chunk: int = CHUNK_BYTES) -> DataFrame:
    """(doc, first, last): window starts from first to last that also occur elsewhere.

    ``texts`` has the columns doc, a key of the text's content, and data, its bytes.
    """
    runs = texts.mapInPandas(lambda b: _runs(b, chunk), "doc bigint, place bigint, common bigint, whole bigint").checkpoint()
    shared = runs.groupBy("common").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("common")
    shared = shared.checkpoint()
    runs = flagged(runs, "common", bit_table(shared, "common")).filter("possible").drop("possible")
    runs = runs.join(shared, "common", "left_semi").checkpoint()
    # One of each kind of run stands for its copies.
    kinds = runs.groupBy("common", "whole").agg(
        (F.count(F.lit(1)) > 1).alias("often"), F.min(F.struct("doc", "place")).alias("run")
    )
    kinds = kinds.checkpoint()
    copied = runs.join(kinds.filter("often"), ["common", "whole"], "left_semi")
    found = copied.select("doc", F.expr("place >> 16").alias("first"), F.expr("(place >> 16) + (place >> 8) % 256").alias("last"))

    asked = kinds.join(_in_several_kinds(kinds), "common", "left_semi")
    asked = asked.groupBy("run.doc").agg(F.collect_list(F.struct("run.place", "often")).alias("asked")).checkpoint()
    possible = flagged(texts, "doc", bit_table(asked, "doc")).filter("possible").drop("possible")
    blocks = possible.dropDuplicates(["doc"]).join(asked, "doc").mapInPandas(
        lambda b: _blocks(b, chunk),
        "doc bigint, first bigint, last bigint, common bigint, whole bigint, often boolean, before bigint, around binary",
    )
    blocks = blocks.checkpoint()
    kinds = blocks.groupBy("common", "whole").agg(
        ((F.count(F.lit(1)) > 1) | F.max("often")).alias("often"), F.count(F.lit(1)).alias("n")
    )
    copied = blocks.filter("not often").join(kinds.filter("n > 1 or often"), ["common", "whole"], "left_semi")
    found = found.union(copied.select("doc", "first", "last"))

    partly = blocks.join(_in_several_kinds(kinds), "common", "left_semi")
    # Equal windows share the middle, lie alike around it and have the same other bytes.
    nth = F.explode(F.sequence(F.lit(0), (F.col("last") - F.col("first")).cast("int")))
    windows = partly.withColumn("nth", nth).select(
        "doc",
        "first",
        "nth",
        "often",
        F.xxhash64("common", F.col("before") - F.col("nth"), F.substr("around", F.col("nth") + 1, F.lit(BLOCK - 1))).alias("span"),
    )
    again = windows.groupBy("span").agg(F.count(F.lit(1)).alias("n"), F.max("often").alias("often"))
    again = again.filter("n > 1 or often").select("span").checkpoint()
    single = flagged(windows.filter("not often"), "span", bit_table(again, "span")).filter("possible")
    single = single.join(again, "span", "left_semi")
    at = F.col("first") + F.col("nth")
    return found.union(single.select("doc", at.alias("first"), at.alias("last")))


def _in_several_kinds(kinds: DataFrame) -> DataFrame:
    """What is shared by runs or blocks that differ elsewhere."""
    return kinds.groupBy("common").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("common")


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", chunk: int = CHUNK_BYTES
) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) per row, ``kept`` being the remaining bytes.

    A byte goes if any :data:`SPAN` bytes around it also start anywhere else, in
    the same text or another, repeated rows included.  Null texts count as empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.select("id", F.xxhash64("text").alias("doc"), F.encode("text", "UTF-8").alias("data"))
    repeated = repeated_runs(rows.filter(F.length("data") >= SPAN).select("doc", "data"), chunk)
    repeated = repeated.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("repeated")).checkpoint()
    kind = docs.schema[id_col].dataType.simpleString()
    # Texts without repeats are handled where they are read.
    rows = flagged(rows, "doc", bit_table(repeated, "doc"))
    whole = rows.filter("not possible").withColumn("repeated", F.lit(None).cast(repeated.schema["repeated"].dataType))
    cut = rows.filter("possible").join(repeated, "doc", "left")
    return whole.select("id", "data", "repeated").union(cut.select("id", "data", "repeated")).mapInPandas(
        _cut, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
