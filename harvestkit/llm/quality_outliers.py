"""Quality rules by robust multivariate outliers.

Each text becomes a vector of transformed statistics.  Per language and source
a minimum-covariance-determinant estimate describes the usual texts, and texts
too far from it by Mahalanobis distance are rejected.  DataFrame functions
only: the texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestkit.operators.joins import broadcast_if_small
from harvestkit.session import ensure_checkpoint_dir

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

# One vector entry each: its formula on the counts, and the least spread that
# counts as usual, so that texts of a very uniform source are not rejected for
# trifles.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.10),
    "symbols": ("ln(1 + 100 * n_symbols / word_chars)", 0.35),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.08),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.15),
    "variety": ("ln(n_distinct_words) / ln(n_words)", 0.05),
    "duplicate_lines": ("sqrt(n_dup_lines / n_lines)", 0.15),
}

# Chi-squared quantile at 1 - 1e-7 for six degrees of freedom.
CUTOFF = 43.3
MIN_GROUP = 200
CORE_SHARE = 0.75
MAX_STEPS = 50


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _count(pattern: str, text: Column) -> Column:
    return F.length(F.regexp_replace(text, f"[^{pattern[1:-1]}]+", F.lit("")))


def repeated_words(words: Column) -> Column:
    """How many words lie in runs of :data:`WINDOW` words that occur twice or more."""
    hashes = F.when(
        F.size(words) > WINDOW,
        F.transform(
            F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW))
        ),
    )

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            twice = F.filter(
                s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])
            )
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        return F.aggregate(
            _let(placed, starts),
            F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
            lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n")),
            lambda acc: acc["n"],
        )

    return F.coalesce(
        _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))), F.lit(0)
    ).cast("long")


def word_counts(words: Column) -> Column:
    """Words, words in repeated runs and distinct words."""
    return F.struct(
        F.size(words).cast("long").alias("n"),
        repeated_words(words).alias("r"),
        F.size(F.array_distinct(words)).cast("long").alias("d"),
    )


def text_counts(text: Column) -> Column:
    """The counts of one text as a struct; a null text counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))

    def counts(t: Column) -> Column:
        words = F.array_remove(F.split(t, SPACE + "+"), "")
        lines = F.filter(F.split(t, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
        return F.struct(
            _let(words, word_counts).alias("w"),
            F.length(F.regexp_replace(t, SPACE + "+", F.lit(""))).cast("long").alias("word_chars"),
            _count(SYMBOLS, t).cast("long").alias("n_symbols"),
            _count(r"[\p{Lu}]", t).cast("long").alias("n_capitals"),
            _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("d"))).alias("l"),
        )

    return _let(text, counts)


def text_statistics(docs: DataFrame, text: str, keep: dict[str, Column]) -> DataFrame:
    """The columns of ``keep`` and, per row, the counts that the rules use."""
    s = F.col("_s")
    return docs.select(*[c.alias(n) for n, c in keep.items()], text_counts(F.col(text)).alias("_s")).select(
        *keep,
        s["w"]["n"].alias("n_words"),
        s["word_chars"].alias("word_chars"),
        s["n_symbols"].alias("n_symbols"),
        (s["l"]["n"] - s["l"]["d"]).cast("long").alias("n_dup_lines"),
        s["w"]["r"].alias("n_repeat_words"),
        s["w"]["d"].alias("n_distinct_words"),
        s["n_capitals"].alias("n_capitals"),
        s["l"]["n"].cast("long").alias("n_lines"),
    )


def _groups(stats: DataFrame, lang: str, source: str, min_group: int) -> tuple[DataFrame, DataFrame]:
    """Per language ``_l`` and source ``_r``: ``grp``, whose estimate judges its texts, and
    a row per ``grp`` whose estimate its texts take part in.

    The judging group is the source, all of its language, or everything, whichever first
    has ``min_group`` texts; null is a language or source of its own.  Estimates that
    judge nothing are left out.
    """
    sizes = stats.filter(~F.col("base_failed")).groupBy(lang, source).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("_of_lang", F.sum("_n").over(Window.partitionBy(lang)))
    of_source = F.to_json(F.struct(F.col(lang).alias("l"), F.col(source).alias("s"), F.lit(1)))
    of_lang = F.to_json(F.struct(F.col(lang).alias("l")))
    name = F.when(F.col("_n") >= min_group, of_source).when(F.col("_of_lang") >= min_group, of_lang).otherwise(F.lit(""))
    key = [F.col(lang).alias("_l"), F.col(source).alias("_r")]
    sizes = sizes.select(*key, name.alias("grp"), F.array(of_source, of_lang, F.lit("")).alias("_all")).checkpoint()
    used = sizes.select("grp").distinct()
    parts = sizes.select("_l", "_r", F.explode("_all").alias("grp")).join(used, "grp", "left_semi")
    return sizes.drop("_all"), parts


def _with_group(rows: DataFrame, groups: DataFrame, lang: str, source: str, how: str) -> DataFrame:
    match = F.col(lang).eqNullSafe(F.col("_l")) & F.col(source).eqNullSafe(F.col("_r"))
    return rows.join(broadcast_if_small(groups, 20_000), match, how).drop("_l", "_r")


def _factor(moments: DataFrame, names: list[str], floors: list[float]) -> DataFrame:
    """Adds the lower Cholesky factor of each group's covariance, ``f_i_j``, and ``log_det``."""
    out = moments
    for i in range(len(names)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") + (F.lit(floors[i] ** 2) if i == j else F.lit(0.0))
            for k in range(j):
                rest = rest - F.col(f"f_{i}_{k}") * F.col(f"f_{j}_{k}")
            out = out.withColumn(f"f_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"f_{j}_{j}"))
    log_det = sum((2 * F.log(F.col(f"f_{i}_{i}")) for i in range(len(names))), F.lit(0.0))
    return out.withColumn("log_det", log_det)


def _distance(rows: DataFrame, fit: DataFrame, names: list[str]) -> DataFrame:
    """Adds each row's squared Mahalanobis distance to its group's estimate."""
    out = rows.join(broadcast_if_small(fit, 20_000), "grp", "left")
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - F.col(f"f_{i}_{k}") * F.col(f"_y{k}")
        out = out.withColumn(f"_y{i}", rest / F.col(f"f_{i}_{i}"))
    distance = sum((F.col(f"_y{i}") * F.col(f"_y{i}") for i in range(len(names))), F.lit(0.0))
    return out.withColumn("distance", distance).select(*rows.columns, "distance")


def _moments(rows: DataFrame, names: list[str]) -> DataFrame:
    aggs = [F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)]
    aggs += [F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i in range(len(names)) for j in range(i + 1)]
    return rows.groupBy("grp").agg(*aggs)


def covariance_estimates(rows: DataFrame, names: list[str], floors: list[float]) -> DataFrame:
    """Minimum-covariance-determinant centre and scatter per ``grp``.

    Starts at the medians and median deviations.  Each step keeps the
    :data:`CORE_SHARE` of a group nearest to its estimate and estimates anew
    from them, which never raises the determinant, until no group's
    determinant falls any more.
    """
    medians = rows.groupBy("grp").agg(*[F.percentile_approx(n, 0.5, 1000).alias(f"m_{i}") for i, n in enumerate(names)])
    spread = rows.join(broadcast_if_small(medians, 20_000), "grp").groupBy("grp").agg(
        *[F.first(f"m_{i}").alias(f"m_{i}") for i in range(len(names))],
        *[
            F.percentile_approx(F.abs(F.col(n) - F.col(f"m_{i}")), 0.5, 1000).alias(f"d_{i}")
            for i, n in enumerate(names)
        ],
    )
    start = [
        ((1.4826 * F.col(f"d_{i}")) ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
        for i in range(len(names))
        for j in range(i + 1)
    ]
    fit = _factor(spread.select("grp", *[f"m_{i}" for i in range(len(names))], *start), names, floors).checkpoint()
    for step in range(MAX_STEPS):
        near = _distance(rows, fit, names)
        edge = near.groupBy("grp").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("_edge"))
        core = near.join(broadcast_if_small(edge, 20_000), "grp").filter(F.col("distance") <= F.col("_edge"))
        new = _factor(_moments(core, names), names, floors).checkpoint()
        old = fit.select("grp", F.col("log_det").alias("_old"))
        fall = new.join(old, "grp").agg(F.max(F.col("_old") - F.col("log_det"))).first()[0]
        fit = new
        if step and (fall is None or fall < 1e-3):
            return fit
    raise RuntimeError(f"covariance estimates still change after {MAX_STEPS} steps")


def judge_quality(
    docs: DataFrame,
    keep: dict[str, Column],
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    cutoff: float = CUTOFF,
    min_group: int = MIN_GROUP,
) -> DataFrame:
    """One row per document: the columns of ``keep``, its counts, ``base_failed``,
    ``distance`` and ``kept``.

    A text fails the base rules if it has under 20 words or if over 30 percent
    of its words lie in repeated runs of eight words; so an empty or null text
    fails.  The others are kept if their squared distance to the estimate of
    their language and source is at most ``cutoff``.  Sources under
    ``min_group`` texts are judged by all texts of their language, or else by
    all texts of the table.
    Repeated rows get the same verdict; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    inner = {"_lang": F.col(lang).cast("string"), "_source": F.col(source).cast("string")}
    outer = {f"_k{i}": c for i, c in enumerate(keep.values())}
    stats = text_statistics(docs, text, outer | inner)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = stats.withColumn("base_failed", failed).checkpoint()
    names = list(FEATURES)
    judges, parts = _groups(stats, "_lang", "_source", min_group)
    rows = stats.withColumns({n: F.when(~F.col("base_failed"), F.expr(f)) for n, (f, _) in FEATURES.items()})
    usable = _with_group(rows.filter(~F.col("base_failed")), parts, "_lang", "_source", "inner")
    usable = usable.select("grp", *names).checkpoint()
    fit = covariance_estimates(usable, names, [floor for _, floor in FEATURES.values()])
    judged = _distance(_with_group(rows, judges, "_lang", "_source", "left"), fit, names)
    kept = ~F.col("base_failed") & (F.col("distance") <= cutoff)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance"]
    return judged.select(
        *[F.col(f"_k{i}").alias(n) for i, n in enumerate(keep)], *counts, F.coalesce(kept, F.lit(False)).alias("kept")
    )


def row_key(docs: DataFrame, columns: list[str]) -> Column:
    """A 64-bit key of a row's values, equal for repeated rows and defined for nulls."""
    return F.xxhash64(*[F.col(c) for c in columns])


def keep_usual(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The documents that :func:`judge_quality` keeps, with their columns as they are."""
    key = row_key(docs, [text, lang, source])
    good = judge_quality(docs, {"_key": key}, text, lang, source).filter("kept").select("_key").distinct()
    return docs.withColumn("_key", key).join(good, "_key", "left_semi").drop("_key")
