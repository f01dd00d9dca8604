"""Removes lines that nearly repeat another line, within and across documents.

Each line's character shingles get a MinHash signature.  Lines that agree in a
band of it are candidates, their exact Jaccard similarity decides, and a
distributed union-find joins what is similar.  One line of each component stays.

The candidates of a band are first compared with one of them, its hub.  Only bands
whose lines are then still in different components are looked at again, and there
only lines outside the largest component look for others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestkit.llm.bit_table import bit_table, flagged
from harvestkit.llm.components import connected_components
from harvestkit.operators.batches import in_slices
from harvestkit.session import ensure_checkpoint_dir

SHINGLE_CHARS = 5
SIMILARITY = 0.8
# Lines of similarity 0.8 share a band with probability 1 - (1 - 0.8^5)^15 = 0.997.
# Unrelated lines share some short shingles, but hardly ever five minima.
BANDS = 15
BAND_ROWS = 5
SEED = 42
# Candidates of a band that are looked at together; more are dealt to blocks, two at a time.
BLOCK = 20_000
# Pairs and characters compared at once.
BATCH_PAIRS = 1 << 10
BATCH_CHARS = 500_000
# Characters whose band keys are made at once; their hashes fit a processor's cache.
BAND_CHARS = 100_000
KNOWN_LINES = 500_000
# Band keys are moved in lists, one for each value of their first bits; the next 32 bits tell the keys of a part apart.
PART_BITS = 14
PACK_KEYS = 1 << 20
# Keys that are sorted at once; a part with more is taken in several steps.
SORT_KEYS = 1 << 20

ODD = [f"odd{k}" for k in range(8)]
# Of two similar lines' shingles together, at most this share is in one line only.
MOST_APART = (1 - SIMILARITY) / (1 + SIMILARITY)

_random = np.random.default_rng(SEED)
FACTORS = _random.integers(1, 1 << 31, BANDS * BAND_ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0x9FB21C651E98DF25)]


def _mix(a: np.ndarray, b: np.ndarray, k: int) -> np.ndarray:
    out = a * MIX[k] + b
    out ^= out >> np.uint64(29)
    return out


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lines' shingles one after another, and where each line's begin.

    A line shorter than a shingle has one, the line itself.
    """
    padded = [line if len(line) >= SHINGLE_CHARS else line.ljust(SHINGLE_CHARS, "\0") for line in lines]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    one = codes * MIX[3]
    one ^= one >> np.uint64(31)
    two = _mix(one[:-1], one[1:], 0)
    four = _mix(two[:-2], two[2:], 1)
    five = _mix(four[:-1], one[4:], 2)
    sizes = np.array([len(p) for p in padded])
    stops = np.cumsum(sizes)
    inside = np.ones(len(codes), bool)
    for k in range(1, SHINGLE_CHARS):
        inside[stops - k] = False
    counts = sizes - (SHINGLE_CHARS - 1)
    return five[inside[: len(five)]], np.concatenate([[0], np.cumsum(counts)[:-1]])


def band_keys(lines: list[str]) -> np.ndarray:
    """One 64-bit key per line and band."""
    hashes, starts = shingle_hashes(lines)
    short = ((hashes * MIX[0]) >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(lines), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(lines), band, np.uint64)
        for factor in FACTORS[band * BAND_ROWS : (band + 1) * BAND_ROWS]:
            key = _mix(key, np.minimum.reduceat(short * factor, starts).astype(np.uint64), 0)
        keys[:, band] = key * MIX[1]
    return keys.view(np.int64)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def line_id(line: str) -> int:
    """Equal to Spark's ``xxhash64`` of the line."""
    return _signed(xxhash.xxh64_intdigest(line.encode("utf-8", "surrogatepass"), SEED))


def _packed(keys: list[np.ndarray], lines: list[np.ndarray]) -> pa.RecordBatch:
    """(part, keys, lines) with the keys of a part, and their lines, in lists."""
    keys, lines = np.concatenate(keys).view(np.uint64), np.concatenate(lines)
    part = (keys >> np.uint64(64 - PART_BITS)).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    part, lines = part[order], lines[order]
    short = (keys[order] >> np.uint64(32 - PART_BITS)).astype(np.uint32).view(np.int32)
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    stops = pa.array(np.append(starts, len(part)), pa.int32())
    return pa.RecordBatch.from_pydict({
        "part": pa.array(part[starts].astype(np.int32)),
        "keys": pa.ListArray.from_arrays(stops, pa.array(short)),
        "lines": pa.ListArray.from_arrays(stops, pa.array(lines)),
    })


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, keys, lines) for the bands of every different line, once per task and memory span."""
    known: set[int] = set()
    keys, said, n = [], [], 0
    for b in in_slices(batches):
        if len(known) > KNOWN_LINES:
            known.clear()
        fresh = {}
        for text in b["text"].to_pylist():
            for line in text.split("\n"):
                if line.strip() and (i := line_id(line)) not in known:
                    known.add(i)
                    fresh[i] = line
        ids, lines = np.array(list(fresh), np.int64), list(fresh.values())
        part = np.cumsum([len(line) for line in lines]) // BAND_CHARS
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(lines)]
        for low, high in pairwise(edges if lines else []):
            keys.append(band_keys(lines[low:high]).ravel())
            said.append(np.repeat(ids[low:high], BANDS))
            n += len(keys[-1])
        if n >= PACK_KEYS:
            yield _packed(keys, said)
            keys, said, n = [], [], 0
    if n:
        yield _packed(keys, said)


def _shared_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows (key, line) whose key the row before or after also has, from rows sorted by key."""
    held = None  # the last row, and whether the row before it has the same key
    for b in batches:
        if not len(b):
            continue
        keys, lines, same = b["key"].to_numpy(), b["line"].to_numpy(), False
        if held is not None:
            keys, lines, same = np.append(held[0], keys), np.append(held[1], lines), held[2]
        like_next = keys[1:] == keys[:-1]
        shared = np.append(same, like_next[:-1])[: len(like_next)] | like_next
        yield pd.DataFrame({"key": keys[:-1][shared], "line": lines[:-1][shared]})
        held = keys[-1], lines[-1], bool(like_next[-1]) if len(like_next) else same
    if held is not None and held[2]:
        yield pd.DataFrame({"key": [held[0]], "line": [held[1]]})


def _to_hubs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(key, hub, line) for every further line of a key, from rows sorted by key, and by line within a batch.

    The hub is the key's first line.  No group is held, whatever its size, so a line
    that comes in several batches is repeated.
    """
    before = np.zeros((0, 3), np.int64)  # the last key, its hub and its last line
    for b in batches:
        if not len(b):
            continue
        keys = np.append(before[:, 0], b["key"].to_numpy())
        lines = np.append(before[:, 2], b["line"].to_numpy())
        first = np.append(True, keys[1:] != keys[:-1])
        hubs = lines.copy()
        hubs[: len(before)] = before[:, 1]
        hubs = hubs[np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))]
        further = ~first & np.append(False, lines[1:] != lines[:-1]) & (lines != hubs)
        yield pd.DataFrame({"key": keys[further], "hub": hubs[further], "line": lines[further]})
        before = np.array([[keys[-1], hubs[-1], lines[-1]]])


def _stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(key, hub, line) for every further line of a key, from rows (key, line) sorted by key."""
    return _to_hubs(b.sort_values(["key", "line"]) for b in _shared_keys(batches))


def _part_stars(batches: Iterator[pa.RecordBatch], most: int = SORT_KEYS) -> Iterator[pa.RecordBatch]:
    """(key, hub, line) for every further line of a key, from rows (part, keys, lines) sorted by part.

    Of a part with many rows, only one line of each key is held from step to step.
    """
    hubs = pd.DataFrame({"key": np.zeros(0, np.int64), "hub": np.zeros(0, np.int64)})
    held, n, last = [], 0, None

    def found(goes_on: bool) -> pa.RecordBatch:
        nonlocal hubs, held, n
        rows = pd.DataFrame({"key": np.concatenate([k for k, _ in held]), "line": np.concatenate([x for _, x in held])})
        rows = pd.concat([hubs.rename(columns={"hub": "line"}), rows])
        rows = rows.sort_values(["key", "line"] if goes_on else "key")
        none = pd.DataFrame({c: np.zeros(0, np.int64) for c in ("key", "hub", "line")})
        stars = pd.concat([none, *_stars(iter([rows]))])
        if len(hubs):
            # A key's hub stays the same, and the smallest line takes the hub's place among the others.
            old = stars["key"].map(hubs.set_index("key")["hub"]).astype("Int64")
            old = old.fillna(stars["hub"]).astype("int64")
            stars = stars.assign(hub=old, line=stars["line"].where(stars["line"] != old, stars["hub"]))
        if goes_on:
            rows = rows[rows["key"] // (1 << 32) == last].groupby("key", as_index=False)["line"].min().rename(columns={"line": "hub"})
            hubs = pd.concat([hubs[hubs["key"] // (1 << 32) == last], rows]).drop_duplicates("key")
        else:
            hubs = hubs.iloc[:0]
        held, n = [], 0
        return pa.RecordBatch.from_pandas(stars, preserve_index=False)

    for b in batches:
        stops = b["keys"].offsets.to_numpy()
        keys, lines = b["keys"].flatten().to_numpy(), b["lines"].flatten().to_numpy()
        parts, stops = b["part"].to_numpy(), stops - stops[0]
        full = np.repeat(parts.astype(np.int64) << 32, np.diff(stops)) | keys.view(np.uint32).astype(np.int64)
        for low, high in pairwise([0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)] if len(parts) else []):
            if n >= most:
                yield found(bool(parts[low] == last))
            held.append((full[stops[low] : stops[high]], lines[stops[low] : stops[high]]))
            n, last = n + len(held[-1][0]), int(parts[low])
    if n:
        yield found(False)


def _sets(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each line's different shingles, marked with the line's number in the first bits, and how many there are."""
    hashes, starts = shingle_hashes(lines)
    owner = np.repeat(np.arange(len(lines), dtype=np.uint64), np.diff(np.append(starts, len(hashes))))
    shift = np.uint64(64 - max(len(lines) - 1, 1).bit_length())
    # The upper bits of a product are its best mixed ones.
    marked = np.sort((owner << shift) | ((hashes * MIX[1]) >> (np.uint64(64) - shift)))
    marked = marked[np.append(True, marked[1:] != marked[:-1])]
    return marked, np.bincount((marked >> shift).astype(np.int64), minlength=len(lines))


def similar(one: list[str], two: list[str], similarity: float = SIMILARITY) -> np.ndarray:
    """Whether each line of ``one`` is similar to the line at the same place of ``two``."""
    a, size_a = _sets(one)
    b, size_b = _sets(two)
    shift = np.uint64(64 - max(len(one) - 1, 1).bit_length())
    both = np.intersect1d(a, b, assume_unique=True)
    both = np.bincount((both >> shift).astype(np.int64), minlength=len(one))
    return both >= similarity * (size_a + size_b - both) - 1e-9


def _marks(lines: list[str]) -> dict[str, np.ndarray]:
    """``n``, the number of each line's different shingles, and whether those in each of 512 classes are odd in number.

    Two lines differ in at most as many classes as there are shingles that only one of them has.
    """
    marked, sizes = _sets(lines)
    shift = 64 - max(len(lines) - 1, 1).bit_length()
    kinds = 64 * len(ODD)
    counts = np.bincount((marked >> np.uint64(shift - 9)).astype(np.int64), minlength=kinds * len(lines))
    odd = np.packbits((counts & 1).astype(np.uint8).reshape(-1, kinds), axis=1, bitorder="little").view(np.int64)
    return {"n": sizes} | dict(zip(ODD, odd.T))


def _sized(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines with their marks, once per batch."""
    for b in batches:
        b = b.drop_duplicates("line")
        part = np.maximum(b["text"].str.len().cumsum().to_numpy() // BATCH_CHARS, np.arange(len(b)) // BATCH_PAIRS)
        for _, rows in b.groupby(part):
            yield rows.assign(**_marks(rows["text"].tolist()))


def _near_others(marks: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Whether the marks of each line allow that it is similar to a line of another component."""
    near = np.zeros(len(marks), bool)
    sizes, bits = marks[:, 0], marks[:, 1:].view(np.uint64)
    step = max(1, BATCH_CHARS // len(marks))
    for low in range(0, len(marks), step):
        n = sizes[low : low + step, None]
        apart = sum(np.bitwise_count(bits[low : low + step, k, None] ^ bits[:, k]).astype(np.int16) for k in range(len(ODD)))
        may = (apart <= MOST_APART * (n + sizes) + 1e-6) & (roots[low : low + step, None] != roots)
        near[low : low + step] = (may & (np.minimum(n, sizes) >= SIMILARITY * np.maximum(n, sizes) - 1e-9)).any(axis=1)
    return near


def _open_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows (piece, line, root) that may be similar to one of another component, from rows with marks sorted by piece."""
    for rows in _whole_pieces(batches):
        piece, marks, roots = rows["piece"].to_numpy(), rows[["n", *ODD]].to_numpy(), rows["root"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(rows)]
        near = [_near_others(marks[a:z], roots[a:z]) for a, z in pairwise(edges)]
        yield rows.loc[np.concatenate(near), ["piece", "line", "root"]]


def _whole_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows, sorted by piece, in batches that part no piece."""
    rest = None
    for b in batches:
        b = b if rest is None else pd.concat([rest, b], ignore_index=True)
        last = b["piece"].iloc[-1] if len(b) else None
        rest, done = b[b["piece"] == last], b[b["piece"] != last]
        if len(done):
            yield done.reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest.reset_index(drop=True)


def _similar_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows (a, b) whose texts of_a and of_b are similar."""
    for b in batches:
        chars = (b["of_a"].str.len() + b["of_b"].str.len()).cumsum().to_numpy()
        part = np.maximum(chars // BATCH_CHARS, np.arange(len(b)) // BATCH_PAIRS)
        for _, rows in b.groupby(part):
            yield rows.loc[similar(rows["of_a"].tolist(), rows["of_b"].tolist()), ["a", "b"]]


def similar_links(
    ids: np.ndarray, lines: list[str], similarity: float = SIMILARITY, roots: np.ndarray | None = None
) -> list[tuple[int, int]]:
    """Links that join all components of similar lines, given those known so far.

    Every line outside the largest known component is compared with all lines of
    other components.
    """
    _, label, counts = np.unique(ids if roots is None else roots, return_inverse=True, return_counts=True)
    marked, sizes = _sets(lines)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    shift = np.uint64(64 - max(len(lines) - 1, 1).bit_length())
    values, column = np.unique(marked & ((np.uint64(1) << shift) - np.uint64(1)), return_inverse=True)
    asked = np.zeros(len(values), np.int32)
    links = []
    for i in np.flatnonzero(label != counts.argmax()):
        own = column[starts[i] : ends[i]]
        asked[own] = 1
        both = np.add.reduceat(asked[column], starts)
        asked[own] = 0
        near = (both >= similarity * (sizes + sizes[i] - both) - 1e-9) & (label != label[i])
        for other in np.unique(label[near]):
            links.append((int(ids[i]), int(ids[np.flatnonzero(near & (label == other))[0]])))
            label[label == other] = label[i]
    return links


def _missing_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(a, b) links between components, from rows (piece, line, root, text) sorted by piece."""
    for rows in _whole_pieces(batches):
        yield _links_of(rows)


def _links_of(rows: pd.DataFrame) -> pd.DataFrame:
    piece, ids, roots = (rows[c].to_numpy() for c in ("piece", "line", "root"))
    texts = rows["text"].tolist()
    edges = np.flatnonzero(np.append(True, piece[1:] != piece[:-1])) if len(piece) else []
    spans = zip(edges, [*edges[1:], len(piece)])
    links = [x for a, z in spans for x in similar_links(ids[a:z], texts[a:z], roots=roots[a:z])]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _unsettled(stars: DataFrame, reached: DataFrame) -> DataFrame:
    """(piece, line, root) of all keys whose lines are not yet in one component.

    A key with more than :data:`BLOCK` lines is dealt to blocks; a piece holds two of them.
    """
    rows = stars.join(reached.withColumnRenamed("node", "line"), "line", "left")
    rows = rows.withColumn("root", F.coalesce("root", "line")).checkpoint()
    groups = rows.groupBy("key", "hub").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor("line").alias("lines"), F.min("root").alias("low"), F.max("root").alias("high")
    )
    # Bands with the same lines are looked at once.
    groups = groups.filter("low < high").groupBy("hub", "n", "lines").agg(F.min("key").alias("key"))
    rows = rows.join(groups.select("key", F.ceil(F.col("n") / BLOCK).alias("blocks")), "key")
    rows = rows.withColumn("block", F.expr("pmod(xxhash64(line), blocks)"))
    rows = rows.withColumn("with", F.explode(F.expr("sequence(0L, blocks - 1)"))).filter("blocks = 1 or block != with")
    piece = F.xxhash64("key", F.least("block", "with"), F.greatest("block", "with"))
    return rows.select(piece.alias("piece"), "line", "root")


def _needed(said: DataFrame, rows: DataFrame, key: str, columns: tuple[str, ...] = ("text",)) -> DataFrame:
    """The lines in column ``key`` of ``rows``, and few others, with the given columns, so that little is shuffled."""
    found = flagged(said, "line", bit_table(rows, key)).filter("possible")
    return found.select("line", *columns).dropDuplicates(["line"])


def _possible_pairs(pairs: DataFrame, marks: DataFrame) -> DataFrame:
    """The pairs (a, b) without those whose marks show that they can't be similar."""
    for side in ("a", "b"):
        pairs = pairs.join(marks.select(F.col("line").alias(side), F.struct("n", *ODD).alias(f"of_{side}")), side)
    n_a, n_b = F.col("of_a.n"), F.col("of_b.n")
    apart = sum((F.bit_count(F.col(f"of_a.{c}").bitwiseXOR(F.col(f"of_b.{c}"))) for c in ODD), F.lit(0))
    most = MOST_APART * (n_a + n_b) + 1e-6
    return pairs.filter((F.least(n_a, n_b) >= SIMILARITY * F.greatest(n_a, n_b) - 1e-9) & (apart <= most)).select("a", "b")


def similar_lines(texts: DataFrame) -> DataFrame:
    """(node, root) for every line hash in ``texts.text`` that is similar to a different line."""
    keys = texts.mapInArrow(_banded, "part int, keys array<int>, lines array<bigint>")
    stars = keys.repartition("part").sortWithinPartitions("part")
    stars = stars.mapInArrow(_part_stars, "key bigint, hub bigint, line bigint").checkpoint()
    pairs = stars.select(F.col("hub").alias("a"), F.col("line").alias("b")).distinct()
    asked = pairs.select(F.explode(F.array("a", "b")).alias("line"))
    said = texts.select(F.explode(_lines(F.col("text"))).alias("text")).withColumn("line", F.xxhash64("text"))
    said = flagged(said, "line", bit_table(asked, "line")).filter("possible").select("line", "text")
    # Texts stay where they are until the marks tell which of them must be compared.
    said = said.mapInPandas(_sized, "line bigint, text string, n bigint" + "".join(f", {c} bigint" for c in ODD)).checkpoint()
    marks = said.select("line", "n", *ODD).dropDuplicates(["line"])
    pairs = _possible_pairs(pairs, marks).checkpoint()
    needed = _needed(said, pairs.select(F.explode(F.array("a", "b")).alias("line")), "line")
    compared = pairs.join(needed.toDF("a", "of_a"), "a").join(needed.toDF("b", "of_b"), "b")
    links = compared.mapInPandas(_similar_pairs, "a bigint, b bigint")
    reached = connected_components(links, "a", "b")
    pieces = _unsettled(stars, reached).checkpoint()
    pieces = pieces.join(_needed(said, pieces, "line", ("n", *ODD)), "line")
    pieces = pieces.repartition("piece").sortWithinPartitions("piece")
    pieces = pieces.mapInPandas(_open_rows, "piece bigint, line bigint, root bigint").checkpoint()
    pieces = pieces.join(_needed(said, pieces, "line"), "line").repartition("piece").sortWithinPartitions("piece")
    more = pieces.mapInPandas(_missing_links, "a bigint, b bigint")
    known = reached.select(F.col("node").alias("a"), F.col("root").alias("b"))
    return connected_components(known.union(more), "a", "b")


def _text_packing() -> tuple[Callable[..., Column], Callable[..., Column]]:
    """Functions that compress a column of texts, and restore it given the texts' sizes in bytes."""

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        codec = pa.Codec("zstd", compression_level=1)
        parts = (part.cast(pa.binary()).to_pylist() for part in in_slices([texts]))
        return pa.array([None if t is None else codec.compress(t, asbytes=True) for part in parts for t in part], pa.binary())

    @F.arrow_udf("string")
    def unpack(packed: pa.Array, sizes: pa.Array) -> pa.Array:
        codec = pa.Codec("zstd")
        pairs = zip(packed.to_pylist(), sizes.to_pylist())
        return pa.array([None if t is None else codec.decompress(t, n, asbytes=True) for t, n in pairs], pa.binary()).view(pa.string())

    return pack, unpack


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", counts: bool = True) -> DataFrame:
    """``docs`` without lines that nearly repeat an earlier one, plus ``n_lines`` and ``n_removed``.

    Of each group of similar lines, followed from link to link, the first stays:
    smallest id, then highest up in the text.  Lines of white space stay.  Rows
    that repeat a whole document count as that document.  Null texts stay null; an
    empty table stays empty.  The two counts replace columns of the same names;
    without ``counts``, the columns are those of ``docs``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(text).alias("text")).filter(F.col("text").isNotNull())
    groups = similar_lines(texts)
    key = F.xxhash64(F.col(id_col), F.col(text))
    places = (
        docs.filter(F.col(text).isNotNull())
        .select(F.col(id_col).alias("id"), key.alias("doc"), _lines(F.col(text)).alias("lines"))
        .select("id", "doc", F.posexplode("lines").alias("nth", "said"))
        .filter(F.rlike("said", F.lit(r"\S")))
        .select("id", "doc", "nth", F.xxhash64("said").alias("line"))
    )
    groups = groups.checkpoint()
    # Most lines resemble no other, and are their own root.
    places = flagged(places, "line", bit_table(groups, "node")).checkpoint()
    grouped = places.filter("possible").join(groups.withColumnRenamed("node", "line"), "line", "left")
    grouped = grouped.select("id", "doc", "nth", F.coalesce("root", "line").alias("root"))
    grouped = grouped.union(places.filter("not possible").select("id", "doc", "nth", "line"))
    place = F.struct(F.col("id").isNull().alias("last"), "id", "doc", "nth")
    first = grouped.groupBy("root").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    first = first.filter("n > 1").drop("n").checkpoint()
    extra = flagged(grouped, "root", bit_table(first, "root")).filter("possible").join(first, "root")
    extra = extra.filter(place != F.col("first"))
    removed = extra.groupBy("doc").agg(F.sort_array(F.collect_set("nth")).alias("removed")).checkpoint()

    # Texts that lose nothing are not shuffled, and the others are compressed on the way.
    rows = flagged(docs.select(F.struct(*docs.columns).alias("row"), key.alias("doc")), "doc", bit_table(removed, "doc"))
    whole = rows.filter("not possible").select("row", F.lit(None).cast("array<int>").alias("removed"))
    pack, unpack = _text_packing()
    rest = [c for c in docs.columns if c != text]
    cut = rows.filter("possible").select(
        "doc", F.struct(*[F.col("row")[c].alias(c) for c in rest]).alias("rest"), F.col("row")[text].alias("said")
    )
    cut = cut.select("doc", "rest", F.octet_length("said").alias("size"), pack("said").alias("packed"))
    cut = cut.join(removed, "doc", "left").select("rest", "removed", unpack("packed", "size").alias("said"))
    row = F.struct(*[(F.col("said") if c == text else F.col("rest")[c]).alias(c) for c in docs.columns])
    rows = whole.union(cut.select(row.alias("row"), "removed"))
    # Split once, in a column of its own, and only where the lines are asked for.
    said, lines = F.col("row")[text], F.col("lines")
    split = _lines(said) if counts else F.when(F.col("removed").isNotNull(), _lines(said))
    rows = rows.select("row", "removed", split.alias("lines"))
    cut = F.when(F.col("removed").isNull(), said).otherwise(without_positions(lines, F.col("removed")))
    added = {
        "n_lines": F.size(lines).cast("long"),
        "n_removed": F.coalesce(F.size("removed"), F.lit(0)).cast("long"),
    }
    added = added if counts else {}
    kept = [(cut if c == text else F.col("row")[c]).alias(c) for c in docs.columns if c not in added]
    return rows.select(*kept, *[column.alias(name) for name, column in added.items()])


def without_positions(lines: Column, removed: Column) -> Column:
    """The lines joined again, without those at the given ascending positions."""
    stops = F.concat(removed, F.array(F.size(lines)))
    stretches = F.transform(
        stops,
        lambda stop, i: F.slice(
            lines, F.coalesce(F.get(removed, i - 1), F.lit(-1)) + 2, stop - F.coalesce(F.get(removed, i - 1), F.lit(-1)) - 1
        ),
    )
    return F.array_join(F.flatten(stretches), "\n")
