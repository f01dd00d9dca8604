"""Classification expressions: file class, project type, topic divisions, labels."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestkit.functions.text import _col, file_extension
from harvestkit.taxonomy import (
    ANALYSIS_EXTENSIONS,
    FALLBACK_OTHER_CODE,
    FALLBACK_RESEARCH_CODE,
    PRIMARY_EXTENSIONS,
    TOPIC_RULES,
)


def _lit_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def file_class(name: Column | str, analysis=ANALYSIS_EXTENSIONS, primary=PRIMARY_EXTENSIONS) -> Column:
    """'ANALYSIS_DATA', 'PRIMARY_DATA' or 'ADDITIONAL_DATA' by file extension."""
    ext = file_extension(name)
    return (
        F.when(ext.isin(*analysis), "ANALYSIS_DATA")
        .when(ext.isin(*primary), "PRIMARY_DATA")
        .otherwise("ADDITIONAL_DATA")
    )


def file_type(name: Column | str) -> Column:
    """Extension without its dot, or 'unknown' when there is none (or only '.')."""
    ext = F.coalesce(file_extension(name), F.lit(""))
    return F.when(F.length(ext) > 1, ext.substr(F.lit(2), F.length(ext))).otherwise("unknown")


def project_type(files: Column | str, analysis=ANALYSIS_EXTENSIONS, primary=PRIMARY_EXTENSIONS) -> Column:
    """Project type from the extensions of its file names.

    QDA_PROJECT if any analysis file, else QD_PROJECT if any primary file, else
    OTHER_PROJECT if any file at all, else NOT_A_PROJECT.  A null name counts as
    a file without extension.
    """
    names = F.coalesce(_col(files), F.array().cast("array<string>"))
    exts = F.transform(names, lambda n: F.coalesce(file_extension(n), F.lit("")))
    return (
        F.when(F.arrays_overlap(exts, _lit_array(analysis)), "QDA_PROJECT")
        .when(F.arrays_overlap(exts, _lit_array(primary)), "QD_PROJECT")
        .when(F.size(exts) > 0, "OTHER_PROJECT")
        .otherwise("NOT_A_PROJECT")
    )


def topic_text(title: Column | str, description: Column | str, keywords: Column | str) -> Column:
    """The text the topic rules read: title, description and the cleaned
    keywords joined by spaces, lower-cased; nulls count as ''."""
    return F.lower(
        F.concat(
            F.coalesce(_col(title), F.lit("")),
            F.lit(" "),
            F.coalesce(_col(description), F.lit("")),
            F.lit(" "),
            F.array_join(F.coalesce(_col(keywords), F.array().cast("array<string>")), " "),
        )
    )


_WILDCARD_DOT = re.compile(r"(?<!\\)\.")
_OTHER_META = re.compile(r"[\^$*+?{}\[\]|()]|\\[^.]")


def term_matches(text: Column, term: str) -> Column:
    """Whether a rule term occurs in ``text``.

    Plain terms become ``contains``; terms whose only pattern syntax is the
    wildcard '.' first test their literal pieces with ``contains`` and only
    then run the regex, which keeps the expensive regex search off most rows.
    Any other pattern goes straight to ``rlike``.  '.' never matches a line
    feed, as in Python's default regex mode.
    """
    if _OTHER_META.search(term):
        return text.rlike("(?d)" + term)
    pieces = [p.replace("\\.", ".") for p in _WILDCARD_DOT.split(term)]
    if len(pieces) == 1:
        return text.contains(pieces[0])
    guard = F.lit(True)
    for piece in pieces:
        if piece:
            guard = guard & text.contains(piece)
    return guard & text.rlike("(?d)" + term)


def rule_fires(text: Column, terms) -> Column:
    """True when any term of one rule occurs in the text."""
    cond = None
    for term in terms:
        m = term_matches(text, term)
        cond = m if cond is None else (cond | m)
    return F.coalesce(cond, F.lit(False))


def fired_codes(text: Column, rules=TOPIC_RULES) -> Column:
    """Distinct codes of the rules that fire on ``text``, in rule order.

    This is the only part of the classification that reads the text, so it
    can be computed once per hit and stored.
    """
    return F.array_distinct(
        F.array_compact(F.array(*[F.when(rule_fires(text, terms), F.lit(code)) for code, terms in rules]))
    )


def codes_from_fired(
    fired: Column | str,
    ptype: Column | str,
    research_fallback: str = FALLBACK_RESEARCH_CODE,
    other_fallback: str = FALLBACK_OTHER_CODE,
) -> Column:
    """Struct (primary_code, secondary_code) from the fired codes.

    The first two fired codes win.  With none the code is the research
    fallback for QDA and QD projects and the other fallback otherwise, and
    there is no secondary code.
    """
    f = _col(fired)
    fallback = F.when(_col(ptype).isin("QDA_PROJECT", "QD_PROJECT"), F.lit(research_fallback)).otherwise(
        F.lit(other_fallback)
    )
    return F.struct(
        F.when(F.size(f) > 0, F.get(f, 0)).otherwise(fallback).alias("primary_code"),
        F.get(f, 1).alias("secondary_code"),
    )


def topic_codes(
    text: Column,
    ptype: Column | str,
    rules=TOPIC_RULES,
    research_fallback: str = FALLBACK_RESEARCH_CODE,
    other_fallback: str = FALLBACK_OTHER_CODE,
) -> Column:
    """Struct (primary_code, secondary_code) from the ordered topic rules:
    :func:`codes_from_fired` of :func:`fired_codes`."""
    return codes_from_fired(fired_codes(text, rules), ptype, research_fallback, other_fallback)


def division_labels(divisions: DataFrame) -> DataFrame:
    """(division_code, label) for every division: 'Sec S / Div NN - name'."""
    return divisions.select(
        "division_code",
        F.concat(
            F.lit("Sec "), "section", F.lit(" / Div "), "division_code", F.lit(" - "), "division_name"
        ).alias("known_label"),
    )


def class_label(code: Column | str, known_label: Column | str) -> Column:
    """Catalog class label of a division code.

    ``known_label`` is the looked-up 'Sec S / Div NN - name' (null when the code
    is not in the lookup); an unknown code gives 'Div NN - Unknown' and a null
    code stays null.
    """
    c = _col(code)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(_col(known_label).isNotNull(), _col(known_label))
        .otherwise(F.concat(F.lit("Div "), c, F.lit(" - Unknown")))
    )
