"""Finds secrets in texts by patterns and a linear-chain conditional random field.

Fixed patterns find secrets of known forms.  The random field learns from those
finds what a secret looks like (its shape, the words around it, the kind of
file) and tags each token as outside, begin or inside.  Each find is also shown
with made-up values of other forms behind other key words, so that the field
finds secrets that no pattern knows.  Tags are decoded by Viterbi.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestkit.operators.batches import in_slices

# Kind, pattern, and the group whose length decides, with the least length.
PATTERNS = (
    (
        "assign",
        re.compile(
            r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        1,
        8,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
LEARNED = "learned"
KINDS = [kind for kind, *_ in PATTERNS] + [LEARNED]

TOKEN = re.compile(r"\w+(?:[+/.-]+\w+)*=*|[^\w\s]")
# Tokens that look like many secrets do; the model trains on all that surrounds them.
TELLING = re.compile(r"\b(?=[\w+/.-]*\d)(?=[\w+/.-]{8})\w+(?:[+/.-]+\w+)*=*")
OUTSIDE, BEGIN, INSIDE = range(3)
BUCKETS = 1 << 14
# Neighbours whose words count, relative to the token.
AROUND = (-3, -2, -1, 1)
# The model trains on at most so many texts, and stretches of their tokens.
TRAIN_TEXTS = 1_000
TRAIN_STRETCHES = 3_000
STRETCH = 24
# Besides, every so many tokens one stretch of ordinary text.
PLAIN_EVERY = 480
# Different tokens whose scores are kept at once.
KNOWN_TOKENS = 300_000

# Each find is also learned with so many made-up values.
VARIANTS = 6
# What may stand before a secret, and the characters and lengths of its forms.
LEADS = [
    *[(key, mark) for key in ("pwd", "pass", "db_pass", "auth", "credential", "private_key", "access_key", "token") for mark in "=:"],
    ("Authorization", ":", "Bearer"),
    ("Authorization", ":", "Basic"),
    ("=", '"'),
    (":", "'"),
]
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
FORMS = [
    (LOWER + UPPER + DIGITS, 16, 48),
    (LOWER + UPPER, 16, 40),
    (LOWER + DIGITS, 8, 32),
    (UPPER + DIGITS, 12, 32),
    ("abcdef" + DIGITS, 16, 64),
]

Span = tuple[int, int, int]  # start, kind, end


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by start, then kind."""
    found = [
        (m.start(), k, m.end())
        for k, (_, pattern, group, least) in enumerate(PATTERNS)
        for m in pattern.finditer(text)
        if len(m.group(group)) >= least
    ]
    return sorted(found)


def _shape(token: str) -> list[str]:
    """What a token looks like: the kinds of characters, its length and how often kinds change."""
    size = f"{min(len(token) // 4, 8)}"
    if token.isalpha():
        humps = min(sum(a.islower() and b.isupper() for a, b in zip(token, token[1:])) // 2, 4)
        return [f"a{size}{humps}", f"alpha{humps}", "n" + size]
    kinds = ["0" if c.isdigit() else "a" if c.isalpha() else "-" for c in token]
    changes = min(sum(a != b for a, b in zip(kinds, kinds[1:])) // 3, 4)
    mix = "".join(sorted(set(kinds)))
    return [f"{mix}{size}{changes}", "m" + mix, "n" + size]


def _file_features(text: str) -> list[str]:
    """Marks of configuration or source files, over the whole text."""
    lines = text.count("\n") + 1
    return [f"set{min(3 * text.count('=') // lines, 3)}", f"code{min(3 * (text.count('{') + text.count(';')) // lines, 3)}"]


def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "surrogatepass")) % BUCKETS


def _features(token: str, before: list[str], after: list[str]) -> list[int]:
    """Buckets of the token's shape and of the words at :data:`AROUND` it."""
    words = []
    for k in AROUND:
        side, i = (before, k) if k < 0 else (after, k - 1)
        words.append(f"{k}{side[i].lower()}" if -len(side) <= i < len(side) else f"{k}edge")
    return [_bucket(f) for f in _shape(token) + words]


def _without_words(features: np.ndarray) -> np.ndarray:
    """The same stretch seen without its words, so that shapes alone also count."""
    blank = features.copy()
    blank[:, 3 : 3 + len(AROUND)] = [_bucket(f"{k}edge") for k in AROUND]
    return blank


@dataclass
class Tagger:
    """Scores of each feature for each tag, and of each tag after another."""

    weights: np.ndarray
    moves: np.ndarray


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


def fit_tagger(features: np.ndarray, tags: np.ndarray, steps: int = 80, rate: float = 0.2, decay: float = 1e-3) -> Tagger:
    """Maximum likelihood by Adam; gradients come from the forward-backward algorithm.

    ``features`` holds the feature buckets by stretch, position and feature,
    ``tags`` the tag by stretch and position.
    """
    n, length, _ = features.shape
    size = BUCKETS * 3
    x = np.zeros(size + 9)
    mean, square = np.zeros_like(x), np.zeros_like(x)
    cells = (features[..., None] * 3 + np.arange(3)).reshape(-1)
    seen = np.eye(3)[tags]
    seen_moves = np.einsum("nti,ntj->ij", seen[:, :-1], seen[:, 1:])
    for step in range(1, steps + 1):
        weights, moves = x[:size].reshape(BUCKETS, 3), x[size:].reshape(3, 3)
        scores = weights[features].sum(2)
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            behind[:, t] = _log_sum(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        wrong = np.exp(ahead + behind - total[:, None, None]) - seen
        pairs = ahead[:, :-1, :, None] + moves + (scores[:, 1:] + behind[:, 1:])[:, :, None, :]
        moved = np.exp(pairs - total[:, None, None, None]).sum((0, 1)) - seen_moves
        spread = np.broadcast_to(wrong[:, :, None, :], (*features.shape, 3)).reshape(-1)
        grad = np.append(np.bincount(cells, spread, size), moved.reshape(-1)) / n + decay * x
        mean = 0.9 * mean + 0.1 * grad
        square = 0.99 * square + 0.01 * grad**2
        x -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Tagger(x[:size].reshape(BUCKETS, 3).copy(), x[size:].reshape(3, 3).copy())


def viterbi(scores: np.ndarray, moves: np.ndarray, before: bool, after: bool) -> np.ndarray:
    """Best tags of a run of tokens; ``before`` and ``after`` say whether an outside token adjoins."""
    best = scores[0] + (moves[OUTSIDE] if before else 0)
    came = []
    for row in scores[1:]:
        ways = best[:, None] + moves
        came.append(ways.argmax(0))
        best = ways.max(0) + row
    if after:
        best = best + moves[:, OUTSIDE]
    tags = [int(best.argmax())]
    for step in reversed(came):
        tags.append(int(step[tags[-1]]))
    return np.array(tags[::-1])


class Scanner:
    """Applies a tagger to all tokens of whole texts.

    A token's scores are sums over its shape and its neighbours' words, so what each
    different token adds is looked up once.  Where outside beats the other tags by more
    than any neighbours could make up for, it is part of every best path; the chain falls
    into the runs between such tokens, which are decoded by themselves.
    """

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves
        self.edges = [weights[_bucket(f"{k}edge")] for k in AROUND]
        into = (moves - moves[:, [OUTSIDE]]).max(0).clip(0)
        out_of = (moves - moves[OUTSIDE]).max(1).clip(0)
        self.most_gain = into + out_of
        self.known: dict[str, int] = {}
        self.added = np.empty((1024, 1 + len(AROUND), 3))

    def _learn(self, tokens: list[str]) -> None:
        """Stores what each token adds to its own scores and to those of its neighbours."""
        low, high = len(self.known), len(self.known) + len(tokens)
        while high > len(self.added):
            self.added = np.concatenate([self.added, np.empty_like(self.added)])
        self.known.update(zip(tokens, range(low, high)))
        words = [t.lower() for t in tokens]
        seen = [[_bucket(f) for f in (*_shape(t), *[f"{k}{w}" for k in AROUND])] for t, w in zip(tokens, words)]
        weights = self.weights[np.array(seen)]
        self.added[low:high, 0] = weights[:, : -len(AROUND)].sum(1)
        self.added[low:high, 1:] = weights[:, -len(AROUND) :]

    def scores(self, text: str, tokens: list[str]) -> np.ndarray:
        """The scores of each tag for each token of the text."""
        if len(self.known) > KNOWN_TOKENS:
            self.known.clear()
        known = self.known
        if fresh := set(tokens).difference(known):
            self._learn(list(fresh))
        added = self.added[[known[t] for t in tokens]]
        scores = added[:, 0] + self.weights[[_bucket(f) for f in _file_features(text)]].sum(0)
        for nth, k in enumerate(AROUND):
            if k < 0:
                scores[-k:] += added[:k, nth + 1]
                scores[:-k] += self.edges[nth]
            else:
                scores[:-k] += added[k:, nth + 1]
                scores[-k:] += self.edges[nth]
        return scores

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Start and end of each tagged secret."""
        tokens = TOKEN.findall(text)
        if not tokens:
            return []
        scores = self.scores(text, tokens)
        unsure = np.flatnonzero((scores + self.most_gain >= scores[:, [OUTSIDE]])[:, [BEGIN, INSIDE]].any(1))
        if not len(unsure):
            return []
        places = [m.span() for m in TOKEN.finditer(text)]
        found: list[tuple[int, int]] = []
        for run in np.split(unsure, np.flatnonzero(np.diff(unsure) > 1) + 1):
            tags = viterbi(scores[run], self.moves, run[0] > 0, run[-1] < len(tokens) - 1)
            for k, at in enumerate(run):
                a, z = places[at]
                if tags[k] == INSIDE and k and tags[k - 1] != OUTSIDE:
                    found[-1] = (found[-1][0], z)
                elif tags[k] != OUTSIDE:
                    found.append((a, z))
        return found


def _varied(words: list[str], at: int, random: Random) -> tuple[list[str], np.ndarray]:
    """The words with a made-up secret at a place and a made-up lead before it, and their tags."""
    letters, least, most = random.choice(FORMS)
    value = "".join(random.choices(letters, k=random.randint(least, most)))
    # Long values with digits are secrets anywhere.
    lead = random.choice([(), random.choice(LEADS)]) if len(value) > 30 and letters[-1] == "9" else random.choice(LEADS)
    lead = lead[max(0, len(lead) - at) :]
    changed = [*words[: at - len(lead)], *lead, value, *words[at + 1 :]]
    tags = np.zeros(len(changed), np.int8)
    tags[at] = BEGIN
    return changed, tags


def _tagged_stretches(text: str) -> list[tuple[bool, bytes, bytes]]:
    """Stretches of tokens around secrets and what looks like them, and of ordinary text,
    with tags from the pattern finds."""
    secrets = [(m.start(g), m.end(g)) for _, p, g, least in PATTERNS for m in p.finditer(text) if len(m.group(g)) >= least]
    places = [m.span() for m in TOKEN.finditer(text)]
    if len(places) < STRETCH:
        return []
    words, starts = [text[a:z] for a, z in places], np.array([a for a, _ in places])
    tags = np.zeros(len(words), np.int8)
    for a, z in sorted(secrets):
        held = np.arange(np.searchsorted(starts, a), np.searchsorted(starts, z))
        tags[held[:1]], tags[held[1:]] = BEGIN, INSIDE
    shared = [_bucket(f) for f in _file_features(text)]
    random = Random(zlib.crc32(text.encode("utf-8", "surrogatepass")))
    found = []

    def learn(has: bool, words: list[str], tags: np.ndarray, a: int) -> None:
        rows = [_features(words[i], words[max(0, i - 3) : i], words[i + 1 : i + 2]) + shared for i in range(a, a + STRETCH)]
        found.append((has, np.array(rows, np.int32).tobytes(), tags[a : a + STRETCH].tobytes()))

    for centre in [i for i, w in enumerate(words) if tags[i] or i % PLAIN_EVERY == 0 or TELLING.fullmatch(w)]:
        a = min(max(0, centre - STRETCH // 2), len(words) - STRETCH)
        learn(bool(tags[centre]), words, tags, a)
        if tags[centre] == BEGIN:
            low, high = max(0, a - 3), a + STRETCH + 1
            for _ in range(VARIANTS):
                changed, new = _varied(words[low:high], centre - low, random)
                learn(True, changed, new, a - low)
    return found


def train(
    docs: DataFrame, text: str = "text", max_texts: int = TRAIN_TEXTS, max_stretches: int = TRAIN_STRETCHES
) -> Tagger | None:
    """A tagger from at most ``max_texts`` different texts, those with likely pattern finds first,
    then those with long tokens that have digits, and at most ``max_stretches`` of their
    stretches, half of them around finds.

    None if the patterns find nothing to learn from.
    """

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame([s for t in b["t"] for s in _tagged_stretches(t)], columns=["has", "features", "tags"])

    texts = docs.select(F.col(text).alias("t")).filter(F.col("t").isNotNull())
    # Texts are ranked by these columns alone; the order by a hash makes the choice the same in every run.
    ranked = texts.select(
        F.rlike("t", F.lit("oken|ecret|assw|AKIA|[0-9a-f]{32}")).alias("likely"),
        F.rlike("t", F.lit(r"\d[\w+/.-]{7}|[\w+/.-]{7}\d")).alias("telling"),
        F.xxhash64("t").alias("key"),
    )
    chosen = ranked.distinct().orderBy(F.desc("likely"), F.desc("telling"), "key").limit(max_texts).select("key")
    chosen = texts.withColumn("key", F.xxhash64("t")).join(F.broadcast(chosen), "key").dropDuplicates(["key"])
    chosen = chosen.select("t").repartition(docs.sparkSession.sparkContext.defaultParallelism)
    found = chosen.mapInPandas(stretches, "has boolean, features binary, tags binary")
    nth = F.row_number().over(Window.partitionBy("has").orderBy(F.xxhash64("features"), "features"))
    found = found.withColumn("nth", nth).filter(F.col("nth") <= max_stretches // 2).toPandas()
    if not found["has"].any():
        return None
    features = [np.frombuffer(f, np.int32).reshape(STRETCH, -1) for f in found["features"]]
    tags = [np.frombuffer(t, np.int8) for t in found["tags"]]
    features += [_without_words(f) for f in features]
    return fit_tagger(np.stack(features), np.stack(tags + tags))


def all_spans(text: str, scanner: Scanner | None) -> list[Span]:
    """Pattern finds, and what the tagger finds apart from them, by start and kind."""
    found = pattern_spans(text)
    if scanner:
        learned = KINDS.index(LEARNED)
        found += [(a, learned, z) for a, z in scanner.spans(text) if all(z <= s or e <= a for s, _, e in found)]
    return sorted(found)


def spans_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{z}" for a, k, z in spans)


def masked(text: str, spans: list[Span], mask: str) -> str:
    """The text with every span, or group of overlapping spans, replaced by ``mask``."""
    parts, done = [], 0
    for a, _, z in spans:
        if a >= done:
            parts += [text[done:a], mask]
        done = max(done, z)
    return "".join([*parts, text[done:]])


def scan(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, a count per pattern kind, base_spans, spans) per row; a null text has none."""
    tagger = train(docs, text)
    shared = docs.sparkSession.sparkContext.broadcast(tagger and (tagger.weights, tagger.moves))
    base = [k for k in KINDS if k != LEARNED]

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(*shared.value) if shared.value else None
        for b in batches:
            rows = []
            for t in b["text"]:
                spans = all_spans(t, scanner)
                known = [s for s in spans if KINDS[s[1]] != LEARNED]
                counts = [sum(k == s[1] for s in known) for k in range(len(base))]
                rows.append((*counts, spans_text(known), spans_text(spans)))
            found = pd.DataFrame(rows, columns=[*base, "base_spans", "spans"])
            found.insert(0, "id", b["id"].to_numpy())
            yield found

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = "".join(f", {k} bigint" for k in base)
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInPandas(scanned, f"id {kind}{counts}, base_spans string, spans string")


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; null texts stay null."""
    tagger = train(docs, text)
    shared = docs.sparkSession.sparkContext.broadcast(tagger and (tagger.weights, tagger.moves))

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(*shared.value) if shared.value else None
        for texts in in_slices(batches):
            cleaned = [t if t is None else masked(t, all_spans(t, scanner), mask) for t in texts.to_pylist()]
            yield pa.array(cleaned, pa.string())

    return docs.withColumn(text, clean(F.col(text)))
