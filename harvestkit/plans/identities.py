"""One identity for all spellings of a person's name."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestkit.operators.batches import grouped
from harvestkit.session import ship_by_value

ship_by_value(sys.modules[__name__])


def name_parts(name: str) -> tuple[str, list[str]]:
    """Family name and given names in lower case, without accents or punctuation.

    The family name is what stands before the first comma; without a comma, it
    is the last word of two characters or more.
    """
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M").lower()
    family, comma, rest = plain.partition(",")

    def words(text: str) -> list[str]:
        cleaned = ("".join(c for c in w if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd") for w in re.split(r"[\s,.]+", text))
        return [w for w in cleaned if w]

    if comma:
        return " ".join(words(family)), words(rest)
    given = words(family)
    long = [k for k, w in enumerate(given) if len(w) > 1]
    return (given.pop(long[-1]) if long else ""), given


def _named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        parts = [name_parts(n) for n in b["name"]]
        yield pd.DataFrame({"name": b["name"], "family": [p[0] for p in parts], "given": [p[1] for p in parts]})


def linked_forms(given: list[list[str]]) -> np.ndarray:
    """A number per list of given names, equal for lists that are one person.

    Two lists fit if their names, compared in pairs as far as both go, are equal
    or one is the other's first letter.  Lists linked by fits over any number of
    steps are one person if all of them fit each other; otherwise each stands alone.
    """
    n, width = len(given), max(map(len, given))
    numbers: dict[str, int] = {"": 0}
    full = np.array([[numbers.setdefault(w, len(numbers)) for w in g + [""] * (width - len(g))] for g in given])
    first = np.array([[numbers.setdefault(w[:1], len(numbers)) for w in g + [""] * (width - len(g))] for g in given])
    group, left = np.full(n, -1), np.arange(n)
    for start in range(n):
        if group[start] >= 0:
            continue
        group[start], members, waiting = start, [start], [start]
        left = left[left != start]
        while waiting and len(left):
            i = waiting.pop()
            short = (full[left] == first[left]) | (full[i] == first[i])
            fits = ((full[left] == full[i]) | (short & (first[left] == first[i])) | (full[left] == 0) | (full[i] == 0)).all(1)
            found, left = left[fits], left[~fits]
            group[found] = start
            members += found.tolist()
            waiting += found.tolist()
        # All fit each other if each place has one first letter, and at most one name beside it.
        for k in range(width):
            letters, names = first[members, k], full[members, k]
            if len(np.unique(letters[letters > 0])) > 1 or len(np.unique(names[names != letters])) > 1:
                group[members] = members
                break
    return group


def _linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for forms in grouped(batches, "group"):
        found = linked_forms([list(g) for g in forms["given"]])
        yield forms[["family", "given"]].assign(person=forms["smallest"].groupby(found).transform("min"))


def creator_identities(people: DataFrame) -> DataFrame:
    """(name, person, n_names, n_projects) per distinct name; ``person`` is its smallest spelling.

    Names of one person share the family name and the first given name's first
    letter.  One task compares the different given names of such a group,
    however many projects and spellings they have.
    """
    rows = people.filter(F.col("name").isNotNull()).select("name", "project_id").distinct().checkpoint()
    names = rows.select("name").distinct().mapInPandas(_named, "name string, family string, given array<string>").checkpoint()
    forms = names.groupBy("family", "given").agg(F.min("name").alias("smallest"))
    forms = forms.withColumn("group", F.xxhash64("family", F.substring(F.get("given", F.lit(0)), 1, 1))).checkpoint()
    several = forms.groupBy("group").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("group")
    linked = forms.join(several, "group").repartition("group").sortWithinPartitions("group")
    linked = linked.mapInPandas(_linked, "family string, given array<string>, person string")
    alone = forms.join(several, "group", "left_anti").select("family", "given", F.col("smallest").alias("person"))
    known = names.join(linked.unionByName(alone), ["family", "given"]).select("name", "person").checkpoint()
    counts = known.groupBy("person").agg(F.count(F.lit(1)).alias("n_names"))
    projects = rows.join(known, "name").groupBy("person").agg(F.count_distinct("project_id").alias("n_projects"))
    return known.join(counts, "person").join(projects, "person").select("name", "person", "n_names", "n_projects")
