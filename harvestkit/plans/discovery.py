"""What the texts of stored datasets tell: related datasets, and phrases worth searching for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestkit.operators.neighbours import most_similar, word_weights

# Datasets are compared if they share one of so many heaviest words.  Among 330
# datasets eight words keep 98 percent of the exact sum of scores, among 3,400 more.
INDEX_WORDS = 8
PHRASE_WORDS = 3


def text_words(text: Column | str) -> Column:
    """Lower-cased words: what lies between characters that are no letters or digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{Nd}]+"), lambda w: w != "")


def stored_datasets(projects: DataFrame) -> DataFrame:
    """The project with the latest download of each dataset, ties to the largest id."""
    latest = F.max(F.struct("download_date", "id", "title", "description", "type")).alias("p")
    return projects.filter(F.col("project_url") != "").groupBy("project_url").agg(latest).select(
        "project_url", "p.title", "p.description", "p.type"
    )


def related_datasets(projects: DataFrame, k: int = 5, index_words: int = INDEX_WORDS) -> DataFrame:
    """Up to ``k`` datasets with the most similar text for each dataset.

    Texts are compared by the cosine of their word weights, and only if they
    share one of their heaviest words, so a few of the best may be missing.
    Datasets without words of their own have no related ones.
    """
    text = F.concat_ws(" ", "title", "description")
    words = stored_datasets(projects).select("project_url", F.explode(text_words(text)).alias("word"))
    found = most_similar(word_weights(words, "project_url", "word").checkpoint(), "project_url", k, index_words)
    return found.select(F.col("a").alias("project_url"), F.col("b").alias("related_url"), "score")


def _phrases(words: str, size: int = PHRASE_WORDS) -> Column:
    """All sequences of one to ``size`` successive words, joined by spaces."""
    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (n - 1), F.lit(1)))
        found = F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " "))
        return F.when(F.size(words) >= n, found).otherwise(F.array().cast("array<string>"))

    return F.concat(*[of_length(n) for n in range(1, size + 1)])


def _information(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def search_term_suggestions(projects: DataFrame, k: int = 100, min_datasets: int = 5) -> DataFrame:
    """The ``k`` phrases most typical of datasets with qualitative-analysis files.

    A phrase scores by the likelihood ratio between its share of those datasets
    and of all others.  Phrases that a stored search already used are left out,
    and so are those of fewer than ``min_datasets`` such datasets.
    """
    is_qda = F.col("type") == "QDA_PROJECT"
    datasets = stored_datasets(projects).select(
        is_qda.alias("qda"), text_words("title").alias("title"), text_words("description").alias("description")
    )
    # Stored, so that a text is not split again for each of its phrases.
    datasets = datasets.checkpoint()
    a, b = datasets.agg(F.count_if("qda"), F.count_if(~F.col("qda"))).first()
    phrases = F.array_distinct(F.concat(_phrases("title"), _phrases("description")))
    counts = datasets.select("qda", F.explode(phrases).alias("phrase")).groupBy("phrase").agg(
        F.count_if("qda").alias("n_qda"), F.count_if(~F.col("qda")).alias("n_other")
    )
    if not a or not b:
        return counts.select("phrase", "n_qda", "n_other", F.lit(0.0).alias("score")).limit(0)
    typical = counts.filter((F.col("n_qda") >= min_datasets) & (F.col("n_qda") * b > F.col("n_other") * a))
    used = projects.select(F.array_join(text_words("query_string"), " ").alias("phrase")).distinct()
    having = (F.col("n_qda") + F.col("n_other")) / (a + b)
    score = 2 * (
        _information(F.col("n_qda"), a * having)
        + _information(F.col("n_other"), b * having)
        + _information(a - F.col("n_qda"), a * (1 - having))
        + _information(b - F.col("n_other"), b * (1 - having))
    )
    scored = typical.join(used, "phrase", "left_anti").select("phrase", "n_qda", "n_other", score.alias("score"))
    return scored.orderBy(F.desc("score"), "phrase").limit(k)
