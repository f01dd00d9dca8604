"""Packs documents into training sequences as a cutting-stock problem.

Sequences are the stock, documents the orders.  A linear program over patterns,
each a mix of piece lengths that fits one sequence, is solved by column
generation: the dual prices of the lengths go into a knapsack that finds the
pattern most worth adding.  Its size depends on the number of length classes
only, so one machine solves it for any number of documents; Spark ranks the
documents of each class and deals them to the patterns.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from harvestkit.llm.bpe_codec import _byte_of_letter, vocabulary_path
from harvestkit.operators.batches import in_slices
from harvestkit.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 2048
END_ID = 1
# Lengths are told apart in steps of this many tokens.
STEP = 8
# A pattern is worth adding if it beats its cost by this share.
GAIN = 1e-3

WORD_END = "</w>"
END_MARK = "\n"
# Characters outside plain Latin text, contractions, and the start of a control token.
SPECIAL = re.compile(r"[^\t-\r -~À-ÖØ-öø-įı-ɏ]|'[^\W\d_]|<\|")
PARTS = re.compile(r"[!-/:-@\[-`{-~]+|[0-9]")


class WordEncoder:
    """Token ids in a vocabulary of words, which drops white space.

    The vocabulary marks the end of each word.  Here the mark is a line feed,
    put after each run of letters or punctuation and after each digit, so that
    one call merges a whole text.  Texts with letters beyond Latin, or with
    anything else that the vocabulary treats in a special way, go through its
    own tokenizer, which is slower.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        letters = _byte_of_letter()
        ranks = {}
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            word = token.removesuffix(WORD_END)
            if all(c in letters for c in word):
                ranks[bytes(letters[c] for c in word) + END_MARK.encode() * (word != token)] = i
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if SPECIAL.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        parted = PARTS.sub(r"\n\g<0>\n", text.lower())
        return self.merges.encode_to_numpy(END_MARK.join(parted.split()) + END_MARK)


def best_pattern(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable mix of lengths that fits, by dynamic programming over the capacity."""
    value, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(lengths, room, "right")
        value[room] = value[room - 1]
        if fits:
            options = value[room - lengths[:fits]] + prices[:fits]
            k = int(options.argmax())
            if options[k] > value[room] + 1e-12:
                value[room], taken[room] = options[k], k
    pattern, room = np.zeros(len(lengths)), capacity
    while room:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= lengths[taken[room]]
    return float(value[capacity]), pattern


def cutting_patterns(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """(times used, pieces of each length) covering exactly ``counts`` pieces.

    Simplex steps start from one pattern per length and swap in the pattern
    that the knapsack prices best, until none gains more than :data:`GAIN`.
    Every state on the way is a valid packing, so a step limit costs only
    padding.  Fractional uses are rounded down, and the few pieces left over
    are packed first-fit, longest first.
    """
    m = len(lengths)
    basis = np.diag(np.maximum(1.0, capacity // lengths))
    inverse = np.diag(1 / basis.diagonal())
    uses = inverse @ counts
    for _ in range(20 * m):
        value, pattern = best_pattern(lengths, np.maximum(inverse.sum(0), 0), capacity)
        if value <= 1 + GAIN:
            break
        change = inverse @ pattern
        limits = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(limits.argmin())
        uses = np.maximum(uses - limits[out] * change, 0)
        uses[out] = limits[out]
        inverse[out] /= change[out]
        others = np.arange(m) != out
        inverse[others] -= np.outer(change[others], inverse[out])
        basis[:, out] = pattern
    left, patterns = counts.astype(np.int64).copy(), []
    for k in np.argsort(-uses):
        held = basis[:, k] > 0
        times = int(min(np.floor(uses[k] + 1e-6), (left[held] // basis[held, k]).min()))
        if times > 0:
            patterns.append((times, basis[:, k].astype(np.int64)))
            left -= times * patterns[-1][1]
    while left.any():
        pattern, room = np.zeros(m, np.int64), capacity
        for k in range(m - 1, -1, -1):
            pattern[k] = min(left[k], room // lengths[k])
            room -= pattern[k] * lengths[k]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        patterns.append((times, pattern))
        left -= times * pattern
    return patterns


def token_pieces(
    docs: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text: str = "text",
    folder: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """(id, start, length, ids_crc32, doc_tokens, size) for documents cut at every
    ``capacity`` tokens, and what is left over once more at half of that, as short
    pieces fill sequences better.  ``size`` is the length in steps, rounded up.
    A null text counts as empty: one piece, the end token."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordEncoder(vocabulary_path(vocabulary, folder))
        for b in in_slices(batches):
            rows = []
            for nth, t in enumerate(b["text"].to_pylist()):
                ids = np.append(words.encode(t), END_ID).astype("<u4")
                n = len(ids)
                cuts = [*range(0, n, capacity), n]
                if cuts[-1] - cuts[-2] > capacity // 2 and n % capacity:
                    cuts.insert(-1, cuts[-2] + capacity // 2)
                for start, stop in zip(cuts, cuts[1:]):
                    crc = zlib.crc32(ids[start:stop].tobytes())
                    rows.append((nth, start, stop - start, crc, n, -(-(stop - start) // STEP)))
            nth, *numbers = np.array(rows, np.int64).T
            names = ["id", "start", "length", "ids_crc32", "doc_tokens", "size"]
            yield pa.RecordBatch.from_arrays([b["id"].take(pa.array(nth)), *map(pa.array, numbers)], names)

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(
        cut, f"id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, size bigint"
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text: str = "text",
    folder: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """One row per piece: id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Every token of every row lies in one piece, repeated rows included.  An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = token_pieces(docs, vocabulary, id_col, text, folder, capacity)
    pieces = pieces.withColumn("part", F.spark_partition_id()).checkpoint()
    per_part = pieces.groupBy("size", "part").agg(F.count(F.lit(1)).alias("n"))
    histogram = per_part.groupBy("size").agg(F.sum("n")).orderBy("size").collect()
    lengths, counts = np.array([tuple(r) for r in histogram], np.int64).reshape(-1, 2).T
    patterns = cutting_patterns(lengths, counts, capacity // STEP) if histogram else []

    # Which ranks of a class each pattern takes, and where its sequences begin.
    slots, sequence, rank = [], 0, np.zeros(len(lengths), np.int64)
    for times, pattern in patterns:
        for k in np.flatnonzero(pattern):
            taken = int(times * pattern[k])
            slots.append((int(lengths[k]), int(rank[k]), int(rank[k]) + taken, int(pattern[k]), sequence))
            rank[k] += taken
        sequence += times
    slots = spark.createDataFrame(slots, "size bigint, low bigint, high bigint, each bigint, first bigint")

    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("size", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("size", "part").orderBy("id", "start")) - 1
    ranked = pieces.withColumn("place", place).join(before, ["size", "part"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("place"))
    dealt = ranked.join(F.broadcast(slots), "size").filter("rank >= low and rank < high")
    dealt = dealt.withColumn("sequence_id", F.expr("first + (rank - low) div each"))
    ahead = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return dealt.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0))).select(
        "id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
