"""Joins texts whose sets of word shingles are nearly the same, exactly, with PartEnum signatures.

Sets are grouped by size.  Within a group, two similar sets differ in a bounded
number of shingles.  All shingles are dealt to partitions, and every few
partitions form a section, with so many sections that similar sets differ at
most once in one of them.  So they agree in all but one partition there, and
every such choice of partitions makes one signature.  Sets that share a
signature are compared; no similar pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestkit.llm.components import connected_components
from harvestkit.operators.joins import broadcast_if_small
from harvestkit.session import ensure_checkpoint_dir, new_work_dir

SHINGLE_WORDS = 3
PERCENT = 90
# Partitions in a section; two sets that differ once there agree in the others.
PARTS = 3
# Largest size in a group by the smallest, about.
BAND_GROWTH = 1.4
# About so many shingles make a block of sets; two blocks are compared at once.
BLOCK = 2_000_000
# Keys that a broadcast may hold; more are joined by a shuffle.
SMALL = 1_000_000
KNOWN = 1 << 20

_M = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0x9FB21C651E98DF25)]


def _mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    out = a * _M[0] + b
    out ^= out >> np.uint64(32)
    out *= _M[1]
    out ^= out >> np.uint64(29)
    return out


class _WordHashes(dict):
    """Hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > KNOWN:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


def shingle_set(text: str, hashes: dict, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles' hashes, ascending; a text with fewer words is one shingle."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    size = min(size, len(words))
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = _mix(total, each[k : k + len(total)])
    return np.unique(total)


def band_tops(growth: float = BAND_GROWTH, highest: int = 1 << 36) -> np.ndarray:
    """The largest size of each group."""
    tops = [1]
    while tops[-1] < highest:
        tops.append(max(tops[-1] + 1, int(tops[-1] * growth)))
    return np.array(tops)


TOPS = band_tops()


def bands_of(n: int, percent: int = PERCENT) -> list[int]:
    """The groups in which a set of ``n`` shingles is compared: its own, and the next if similar sets may lie there."""
    own = int(np.searchsorted(TOPS, n))
    return [own, own + 1] if 100 * n >= percent * (int(TOPS[own]) + 1) else [own]


def partition_sums(shingles: np.ndarray, band: int, percent: int = PERCENT) -> np.ndarray | None:
    """One hash per section and partition of what the set has there; null if only equal sets are similar."""
    differing = 2 * (100 - percent) * int(TOPS[band]) // (100 + percent)
    if not differing:
        return None
    sections = differing // 2 + 1
    sums = np.zeros(sections * PARTS, np.uint64)
    np.add.at(sums, (shingles >> np.uint64(16)) % np.uint64(len(sums)), shingles * _M[2])
    return sums.reshape(sections, PARTS)


def signatures(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Signed 64-bit signatures; the last eight bits name the size group."""
    found = [np.zeros(0, np.uint64)]
    for band in bands_of(len(shingles), percent) if len(shingles) else []:
        sums = partition_sums(shingles, band, percent)
        if sums is None:
            continue
        place = np.arange(len(sums), dtype=np.uint64) * np.uint64(PARTS)
        for left_out in range(PARTS):
            key = place + np.uint64(left_out)
            for part in range(PARTS):
                if part != left_out:
                    key = _mix(key, sums[:, part])
            found.append((key & ~np.uint64(255)) | np.uint64(band))
    return np.concatenate(found).view(np.int64)


def _set_id(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    total = _mix(np.add.reduce(shingles * _M[3], keepdims=True), np.uint64(len(shingles)))
    return int(total.view(np.int64)[0])


def _signed_sets(size: int, percent: int):
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, known = _WordHashes(), set()
        for b in batches:
            rows = []
            for text in b["text"]:
                shingles = shingle_set(text, hashes, size)
                key = _set_id(shingles)
                # Copies in one task need no signatures of their own.
                rows.append((len(shingles), key, None if key in known else signatures(shingles, percent)))
                if len(known) > KNOWN:
                    known.clear()
                known.add(key)
            # As objects, since numbers next to nulls would turn into floats.
            found = pd.DataFrame(rows, columns=["n", "set", "signatures"], dtype=object).astype({"n": "int64"})
            yield pd.concat([b[["id", "key"]], found], axis=1)

    return of_batches


def _compared_sets(size: int, percent: int):
    """(set, shingles, profiles): a profile has two bytes for each partition of a size group."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for b in batches:
            rows = []
            for text in b["text"]:
                shingles = shingle_set(text, hashes, size)
                sums = [(band, partition_sums(shingles, band, percent)) for band in bands_of(len(shingles), percent)]
                short = [(band, (s >> np.uint64(48)).astype(np.uint16).tobytes()) for band, s in sums if s is not None]
                profiles = [{"band": band, "profile": p} for band, p in short]
                rows.append((_set_id(shingles), shingles.view(np.int64), profiles))
            yield pd.DataFrame(rows, columns=["set", "shingles", "profiles"])

    return of_batches


def _groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows of each key, from batches sorted by it."""
    rest = None
    for b in batches:
        b = b if rest is None else pd.concat([rest, b], ignore_index=True)
        edges = [0, *(np.flatnonzero(np.diff(b[key].to_numpy())) + 1).tolist()]
        for low, high in pairwise(edges):
            yield b.iloc[low:high]
        rest = b.iloc[edges[-1] :]
    if rest is not None and len(rest):
        yield rest


def _missing_links(percent: int):
    """Links (a, b) between components of a piece, one for every two that it joins.

    Only members outside the largest component look for others, first by
    profile, then by their shingles, until each component they touch is joined.
    """

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _groups(batches, "piece"):
            sets, blocks, shingles = rows["set"].to_numpy(), rows["block"].to_numpy(), rows["shingles"].tolist()
            sizes = np.array([len(s) for s in shingles])
            profiles = np.stack([np.frombuffer(p, np.uint16) for p in rows["profile"]])
            _, label, counts = np.unique(rows["root"].to_numpy(), return_inverse=True, return_counts=True)
            small = label != counts.argmax()
            two = blocks.min() < blocks.max()
            links = []
            for i in np.flatnonzero(small):
                possible = (label != label[i]) & (~small | (np.arange(len(sets)) > i))
                if two:
                    possible &= blocks != blocks[i]
                others = np.flatnonzero(possible)
                apart = (profiles[others] != profiles[i]).sum(1)
                near = (100 + percent) * apart <= (100 - percent) * (sizes[others] + sizes[i])
                for j in others[near]:
                    if label[j] == label[i]:
                        continue
                    both = len(np.intersect1d(shingles[i], shingles[j], assume_unique=True))
                    if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                        links.append((int(sets[i]), int(sets[j])))
                        label[label == label[j]] = label[i]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return of_batches


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingles are similar enough."""
    one = sets.select(F.col("set").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("set").alias("b"), F.col("shingles").alias("of_b"))
    rows = pairs.join(one, "a").join(two, "b").withColumn("both", F.size(F.array_intersect("of_a", "of_b")).cast("long"))
    return rows.filter(100 * F.col("both") >= percent * (F.size("of_a") + F.size("of_b") - F.col("both"))).select("a", "b")


def _in_pieces(members: DataFrame, compared: DataFrame) -> DataFrame:
    """Cuts each hub's members into blocks; a piece holds two blocks, or one if all fit into it."""
    sizes = members.groupBy("hub", "band").agg(
        F.sum("n").alias("shingles"), F.min("root").alias("low"), F.max("root").alias("high")
    )
    sizes = sizes.filter("low < high").select("hub", "band", F.ceil(F.col("shingles") / BLOCK).alias("blocks"))
    rows = members.join(sizes, ["hub", "band"]).withColumn("block", F.expr("pmod(xxhash64(set), blocks)"))
    rows = rows.withColumn("with", F.explode(F.expr("sequence(0L, blocks - 1)")))
    piece = F.xxhash64("hub", "band", F.least("block", "with"), F.greatest("block", "with"))
    profile = F.filter("profiles", lambda p: p["band"] == F.col("band"))[0]["profile"]
    return rows.join(compared, "set").select(piece.alias("piece"), "block", "set", "root", "shingles", profile.alias("profile"))


def join_similar(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """(id, n_shingles, component) per row: the smallest id that links reach, itself included.

    Two texts link if the shingles they share are at least ``percent`` percent
    of those that either has.  Letters A to Z match in either case.  Texts with
    equal sets, repeated rows included, are compared as one.  Each signature's
    most copied set, its hub, is compared with the others first; what this leaves in
    different components is then compared in blocks, hub by hub.  Texts that are null or
    have no words link with nothing; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text"))
    folder = f"{new_work_dir(spark, 'shingle-join')}/signed"
    signed = texts.mapInPandas(
        _signed_sets(shingle_words, percent), f"id {kind}, key bigint, n bigint, set bigint, signatures array<bigint>"
    )
    signed.write.parquet(folder)
    signed = spark.read.parquet(folder)
    sets = signed.filter("n > 0").groupBy("set").agg(
        F.min("id").alias("first"), F.min("key").alias("key"), F.count(F.lit(1)).alias("copies"), F.max("n").alias("n")
    )
    sets = sets.checkpoint()

    holders = signed.select("set", F.explode("signatures").alias("signature"))
    shared = holders.groupBy("signature").agg(
        F.min("set").alias("a"), F.max("set").alias("b"), F.count(F.lit(1)).alias("holders")
    )
    shared = shared.filter("a < b").checkpoint()
    several = broadcast_if_small(shared.filter("holders > 2").select("signature"), SMALL)
    members = holders.join(several, "signature").distinct().join(sets.select("set", "copies", "n"), "set").checkpoint()
    hubs = members.groupBy("signature").agg(F.max(F.struct("copies", "set"))["set"].alias("hub"))
    to_hub = members.join(hubs, "signature").filter("set != hub")
    to_hub = to_hub.select(F.least("set", "hub").alias("a"), F.greatest("set", "hub").alias("b"))
    pairs = shared.filter("holders = 2").select("a", "b").union(to_hub).distinct().checkpoint()

    asked = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    asked = asked.join(sets, "set").select("key")
    found = texts.join(broadcast_if_small(asked, SMALL), "key").select("text")
    compared = found.mapInPandas(
        _compared_sets(shingle_words, percent),
        "set bigint, shingles array<bigint>, profiles array<struct<band: int, profile: binary>>",
    )
    compared = compared.dropDuplicates(["set"]).checkpoint()
    links = _similar(pairs, compared, percent).checkpoint()

    reached = connected_components(links, "a", "b").withColumnRenamed("node", "set")
    members = members.join(hubs, "signature").withColumn("band", F.col("signature").bitwiseAND(F.lit(255)).cast("int"))
    members = members.select("hub", "band", "set", "n").distinct().join(reached, "set", "left")
    members = members.withColumn("root", F.coalesce("root", "set"))
    pieces = _in_pieces(members, compared).repartition("piece").sortWithinPartitions("piece")
    links = links.union(pieces.mapInPandas(_missing_links(percent), "a bigint, b bigint"))

    reached = connected_components(links, "a", "b").withColumnRenamed("node", "set")
    grouped = sets.join(reached, "set", "left").withColumn("root", F.coalesce("root", "set"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component"))
    grouped = grouped.join(smallest, "root").select("set", "component")
    rows = signed.select("id", F.col("n").alias("n_shingles"), "set").join(grouped, "set", "left")
    return rows.select("id", "n_shingles", F.coalesce("component", "id").alias("component"))
