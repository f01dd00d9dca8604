"""Near-duplicate texts by SimHash and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestkit.llm.components import connected_components
from harvestkit.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
SEGMENTS = 2
SEGMENT_BITS = 64 // SEGMENTS


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint, as a signed number: a bit is set if over half of
    the shingles' hashes have it.  Texts shorter than a shingle are one shingle;
    a text without words has fingerprint zero."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], np.uint64)
    set_in = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64)
        set_in += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, fp) per row of ``docs``; a null text counts as empty."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"id": b["id"], "fp": [simhash(t) for t in b["text"]]})

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInPandas(of_batches, f"id {docs.schema[id_col].dataType.simpleString()}, fp bigint")


def _segment(fp: Column, k: int) -> Column:
    return F.shiftrightunsigned(fp, k * SEGMENT_BITS).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(a, b) for all different fingerprints ``fp`` at most ``max_distance`` bits apart.

    If two fingerprints differ by at most three bits, one of their two halves
    differs by at most one.  So each fingerprint looks up, per half, that half
    and all halves one bit away in a table of halves, and whole fingerprints
    are compared for what it finds.  Of two halves one bit apart only the one
    with the bit clear looks for the other, which halves the lookups.
    """
    if max_distance >= 2 * SEGMENTS:
        raise ValueError(f"balls of radius one in {SEGMENTS} segments cover distances up to {2 * SEGMENTS - 1}")
    table = prints.select("fp", F.explode(F.array(*[F.lit(k) for k in range(SEGMENTS)])).alias("k"))
    part = F.when(F.col("k") == 0, _segment(F.col("fp"), 0)).otherwise(_segment(F.col("fp"), 1))
    table = table.select("fp", "k", part.alias("part"))
    flips = F.transform(F.sequence(F.lit(0), F.lit(SEGMENT_BITS - 1)), lambda i: F.expr("1L") * F.pow(F.lit(2.0), i).cast("long"))
    clear = F.filter(flips, lambda bit: F.col("part").bitwiseAND(bit) == 0)
    ball = F.concat(F.array(F.col("part")), F.transform(clear, lambda bit: F.col("part").bitwiseOR(bit)))
    probes = table.select(F.col("fp").alias("a"), "k", F.posexplode(ball).alias("nth", "part"))
    found = probes.join(table.withColumnRenamed("fp", "b"), ["k", "part"])
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Equal halves find each other from both sides; one side is enough.
    return found.filter((apart <= max_distance) & ((F.col("nth") > 0) | (F.col("a") < F.col("b")))).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, fp, component) per row: the smallest id that links reach, itself included.

    Equal fingerprints are one node of the link graph, so a text copied any
    number of times costs one lookup.  Texts without words share fingerprint
    zero and are linked like any other.  Null ids are never the smallest.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, id_col, text).checkpoint()
    prints = rows.groupBy("fp").agg(F.min("id").alias("first"))
    reached = connected_components(close_pairs(prints.select("fp")), "a", "b")
    prints = prints.join(reached.withColumnRenamed("node", "fp"), "fp", "left")
    prints = prints.withColumn("root", F.coalesce("root", "fp"))
    smallest = prints.groupBy("root").agg(F.min("first").alias("component"))
    return rows.join(prints.join(smallest, "root").select("fp", "component"), "fp").select("id", "fp", "component")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows that repeat the kept id stay too; a group whose ids are all null is kept.
    """
    first = near_duplicates(docs, id_col, text).filter(F.col("id").eqNullSafe(F.col("component")))
    first = first.select(F.col("id").alias("_first")).distinct()
    return docs.join(first, docs[id_col].eqNullSafe(first["_first"]), "left_semi")
