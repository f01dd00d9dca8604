"""Byte-pair encoding and decoding, with long texts encoded in parallel.

A long text is cut into halves, again and again, down to pieces that separate
tasks encode.  The halves are then joined up the tree: around each join a
window is encoded anew and grown until it agrees with both sides.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestkit.session import ensure_checkpoint_dir

# How the tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters of a piece that one task encodes, and of the first window at a join.
PIECE_CHARS = 1 << 15
WINDOW_CHARS = 64


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others,
    in order, as the letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a byte-level vocabulary file in the tokenizers format."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    letters = _byte_of_letter()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def vocabulary_path(name: str, folder: str | None) -> str:
    """``name`` in ``folder``, by default the one that TOKENIZER_DIR names where this runs."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of one text.  Lone surrogates become replacement characters."""
    return encoding.encode_to_numpy(text, allowed_special="all")


def _ends(encoding: tiktoken.Encoding, ids: np.ndarray) -> np.ndarray:
    """Byte offset at which each token ends."""
    return np.cumsum([len(t) for t in encoding.decode_tokens_bytes(ids.tolist())], dtype=np.int64)


def join_halves(
    encoding: tiktoken.Encoding, left: np.ndarray, right: np.ndarray, window: int = WINDOW_CHARS
) -> np.ndarray:
    """Ids of the concatenation of two texts, given the ids of each.

    The bytes around the join are encoded anew.  If the window's first tokens
    are those that the left half has there, and its last ones those of the
    right half, every pair of neighbouring tokens comes from a valid encoding,
    and so does the whole.  Otherwise the window doubles; at its largest it is
    the whole text.
    """
    if not len(left) or not len(right):
        return np.concatenate([left, right])
    ends_l, ends_r = _ends(encoding, left), _ends(encoding, right)
    guard = WINDOW_CHARS // 2
    while True:
        first = int(np.searchsorted(ends_l, ends_l[-1] - window, "right"))
        last = int(np.searchsorted(ends_r, window, "left")) + 1
        whole_l, whole_r = first == 0, last >= len(right)
        near = np.concatenate([left[first:], right[:last]])
        data = encoding.decode_bytes(near.tolist())
        try:
            new = encode(encoding, data.decode("utf-8"))
        except UnicodeDecodeError:  # an edge inside a character
            if whole_l and whole_r:
                raise
            window += 1
            continue
        if whole_l and whole_r:
            return new
        ends = _ends(encoding, new)
        n_l = _agreeing(new, left[first:], ends, guard)
        n_r = _agreeing(new[::-1], right[:last][::-1], ends[-1] - ends[::-1] + _sizes(ends)[::-1], guard)
        if (whole_l or n_l) and (whole_r or n_r):
            return np.concatenate([left[:first], new, right[last:]])
        window *= 2


def _sizes(ends: np.ndarray) -> np.ndarray:
    return np.diff(ends, prepend=0)


def _agreeing(new: np.ndarray, old: np.ndarray, ends: np.ndarray, guard: int) -> bool:
    """Do both begin with the same tokens over at least ``guard`` bytes?"""
    n = int(np.searchsorted(ends, guard, "left")) + 1
    return n < min(len(new), len(old)) and bool((new[:n] == old[:n]).all())


def join_tree(encoding: tiktoken.Encoding, parts: list[np.ndarray]) -> np.ndarray:
    """Joins neighbouring parts pairwise until one is left."""
    while len(parts) > 1:
        pairs = [join_halves(encoding, a, b) for a, b in zip(parts[::2], parts[1::2])]
        parts = pairs + parts[2 * len(pairs) :]
    return parts[0]


def _digests(encoding: tiktoken.Encoding, ids: np.ndarray) -> tuple[int, str, str]:
    """Token count and SHA-256 of the ids, as 32-bit numbers, and of the decoded text."""
    text = encoding.decode(ids.tolist())
    return (
        len(ids),
        hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
        hashlib.sha256(text.encode("utf-8")).hexdigest(),
    )


def round_trip(
    docs: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text: str = "text",
    folder: str | None = None,
    piece_chars: int = PIECE_CHARS,
) -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) per row; a null text counts as empty.

    Texts of up to ``piece_chars`` characters are encoded where they are read.
    Longer ones go out as pieces, each distinct text once, and are joined
    again per text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    out = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def short(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(vocabulary_path(vocabulary, folder))
        for b in batches:
            found = pd.DataFrame([_digests(encoding, encode(encoding, t)) for t in b["text"]], columns=names)
            found.insert(0, "id", b["id"].to_numpy())
            yield found

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(vocabulary_path(vocabulary, folder))
        for b in batches:
            yield pd.DataFrame(
                {
                    "digest": b["digest"],
                    "nth": b["nth"],
                    "ids": [encode(encoding, t).astype("<u4").tobytes() for t in b["piece"]],
                }
            )

    loaded: dict[str, tiktoken.Encoding] = {}  # filled once in each task

    def joined(b: pd.DataFrame) -> pd.DataFrame:
        if vocabulary not in loaded:
            loaded[vocabulary] = load_encoding(vocabulary_path(vocabulary, folder))
        encoding = loaded[vocabulary]
        parts = [np.frombuffer(x, "<u4") for x in b.sort_values("nth")["ids"]]
        found = (b["digest"].iloc[0], *_digests(encoding, join_tree(encoding, parts)))
        return pd.DataFrame([found], columns=["digest", *names])

    is_long = F.length("text") > piece_chars
    here = rows.filter(~is_long).mapInPandas(short, f"id {id_type}, {out}")
    far = rows.filter(is_long).withColumn("digest", F.sha2("text", 256))
    starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / piece_chars).cast("int"))
    leaves = (
        far.select("digest", "text", F.explode(starts).alias("nth"))
        .select("digest", "nth", F.expr(f"substring(text, nth * {piece_chars} + 1, {piece_chars})").alias("piece"))
        .dropDuplicates(["digest", "nth"])
    )
    encoded = leaves.mapInPandas(pieces, "digest string, nth int, ids binary")
    whole = encoded.groupBy("digest").applyInPandas(joined, f"digest string, {out}")
    return here.unionByName(far.select("id", "digest").join(whole, "digest").drop("digest"))
