"""Document fingerprints that keep every shingle hash below a threshold.

The sketch of a text is a fixed fraction of its shingles, whatever its length,
so sketches of a part and of the whole hold the same hashes for what they
share, and the sketch of a union is the union of sketches.  DataFrame functions
only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
KEPT_ONE_IN = 4
SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, kept_one_in: int = KEPT_ONE_IN) -> Column:
    """Sorted hashes of the text's different shingles that fall below the threshold.

    The smallest hash always stays, so that very short texts have a sketch.
    Shorter texts than a shingle are one shingle; texts without words have none.
    """
    limit = -(1 << 63) + (1 << 64) // kept_one_in

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (shingle_words - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, shingle_words)))

    def kept(words: Column) -> Column:
        low = _let(hashes(words), lambda h: F.concat(F.filter(h, lambda x: x < limit), F.array(F.array_min(h))))
        return F.when(F.size(words) > 0, F.sort_array(F.array_distinct(low)))

    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")
    return F.coalesce(_let(words, kept), F.array().cast("array<bigint>"))


def merge_sketches(sketches: Column) -> Column:
    """Aggregate: the sketch of all texts of a group together."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(sketches))))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other one has.

    Two texts without words are alike (1); one without words is unlike any other (0).
    """
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise(
        (F.size(a) == F.size(b)).cast("double")
    )


def as_text(hashes: Column) -> Column:
    """The sketch as 16 lowercase hexadecimal digits per hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")
