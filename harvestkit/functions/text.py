"""String and array expressions used throughout the catalog."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from harvestkit.taxonomy import BOT_CHALLENGE_PHRASES

# Every character Python's str.isspace() accepts.  Java's \s misses most of
# them, so the class is spelled out for the JVM regex engine.
UNICODE_SPACE = (
    r"[\x09-\x0d\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# Last suffix of a path's base name, dot included.  The base name must not
# start with the dot, so '.pdf' has no extension and 'a.tar.gz' has '.gz'.
EXTENSION_PATTERN = r"[^./][^/]*(\.[^./]*)\z"

# Everything from '<' to the next '>' (at least one character between).
TAG_PATTERN = r"<[^>]+>"

# A class label 'Div NN - name'; '.' stops only at a line feed.
LABEL_PATTERN = r"(?dU)Div (\d+) - (.+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_extension(name: Column | str) -> Column:
    """Lower-cased last suffix of the base name with its dot, '' when none."""
    return F.lower(F.regexp_extract(_col(name), EXTENSION_PATTERN, 1))


def strip_unicode_space(text: Column | str) -> Column:
    """Remove Unicode white space at both ends (Python's str.strip())."""
    return F.regexp_replace(_col(text), f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def clean_keywords(raw: Column | str) -> Column:
    """Split a raw keyword string into cleaned keywords.

    Pieces are cut at ',', ';' and '|', stripped of white space, lower-cased,
    and each inner run of white space becomes one '-'.  Empty pieces are
    dropped; order and repeats are kept.  Null gives an empty array.
    """
    pieces = F.split(F.coalesce(_col(raw), F.lit("")), "[,;|]")
    cleaned = F.transform(
        pieces,
        lambda p: F.regexp_replace(F.lower(strip_unicode_space(p)), f"{UNICODE_SPACE}+", "-"),
    )
    return F.filter(cleaned, lambda k: k != F.lit(""))


def strip_tags(text: Column | str) -> Column:
    """Delete every '<...>' run; entities and the text between tags stay."""
    return F.regexp_replace(_col(text), TAG_PATTERN, "")


def project_slug(repository_id: Column | str, title: Column | str) -> Column:
    """Folder name 'project_{id}_' + first 30 title characters, lower-cased,
    with every character outside a-z and 0-9 replaced by '_'."""
    head = F.lower(F.substring(F.coalesce(_col(title), F.lit("")), 1, 30))
    return F.concat(
        F.lit("project_"),
        _col(repository_id).cast("string"),
        F.lit("_"),
        F.regexp_replace(head, "[^a-z0-9]", "_"),
    )


def short_label(label: Column | str) -> Column:
    """Chart label: 'D{code}: ' + 28 characters of the division name, or the
    first 32 characters of a label that is not of the 'Div NN - name' form."""
    lab = _col(label)
    return (
        F.when(
            lab.rlike(LABEL_PATTERN),
            F.concat(
                F.lit("D"),
                F.regexp_extract(lab, LABEL_PATTERN, 1),
                F.lit(": "),
                F.substring(F.regexp_extract(lab, LABEL_PATTERN, 2), 1, 28),
            ),
        ).otherwise(F.substring(lab, 1, 32))
    )


def is_bot_challenge(body: Column | str, phrases=BOT_CHALLENGE_PHRASES) -> Column:
    """True when the lower-cased body contains a bot-check phrase."""
    low = F.lower(_col(body))
    cond = F.lit(False)
    for phrase in phrases:
        cond = cond | low.contains(phrase)
    return F.coalesce(cond, F.lit(False))
