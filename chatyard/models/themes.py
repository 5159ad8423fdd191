"""Unsupervised clustering of chats by visitor text."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    desc,
    explode,
    lit,
    ln,
    row_number,
    sort_array,
    struct,
    when,
)

from chatyard.functions.messages import visitor_text
from chatyard.functions.text import words
from chatyard.models.common import UNTIL_CONVERGED
from chatyard.operators.chats import current_chats
from chatyard.staging import materialize

log = logging.getLogger(__name__)

_NUM_FEATURES = 2**14
#: K-means converges when no centroid moves further than this. Feature vectors have unit length.
_TOLERANCE = 0.01
_NUM_TOP_WORDS = 8


class Theme(NamedTuple):
    """A cluster of chats and its highest-weighted words."""

    number: int
    chats: int
    typical_words: list[str]


class ThemeClusteringResult(NamedTuple):
    """Cluster assignments (chat ``id`` and ``theme``) and a summary of each theme."""

    assignments: DataFrame
    themes: list[Theme]


def discover_themes(
    records: DataFrame, count: int = 20, seed: int = 1
) -> ThemeClusteringResult:
    """Cluster the chats whose visitor text contains an ASCII letter into at most ``count`` themes.

    Runs k-means on L2-normalized TF-IDF vectors. Feature hashing includes every word regardless of
    vocabulary size, and only fixed-size vectors leave the executors.
    """
    text = col("text")
    tokens = when(text.rlike("[A-Za-z]"), array_distinct(words(text))).alias("tokens")
    chats = current_chats(records.withColumn("text", visitor_text()), tokens).dropna()
    chats = materialize(chats, "theme-features")
    num_chats = chats.count()
    if not num_chats:
        return ThemeClusteringResult(chats.select("id", lit(0).alias("theme")), [])

    stages = [
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=_NUM_FEATURES),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
        KMeans(
            k=count,
            seed=seed,
            maxIter=UNTIL_CONVERGED,
            tol=_TOLERANCE,
            predictionCol="theme",
        ),
    ]
    model = Pipeline(stages=stages).fit(chats)
    summary = model.stages[-1].summary
    clustered_chats = model.transform(chats)
    log.info("themes fitted in %d iterations", summary.numIter)

    top_words = _top_words_per_theme(clustered_chats, num_chats)
    themes = [
        Theme(i, size, top_words.get(i, []))
        for i, size in enumerate(summary.clusterSizes)
    ]
    for theme in themes:
        log.info(
            "theme %d, %d chats: %s",
            theme.number,
            theme.chats,
            " ".join(theme.typical_words),
        )
    return ThemeClusteringResult(clustered_chats.select("id", "theme"), themes)


def _top_words_per_theme(
    clustered_chats: DataFrame, num_chats: int
) -> dict[int, list[str]]:
    """Return each theme's top words, ranked by document frequency in the theme times global IDF."""
    word_counts = clustered_chats.select("theme", explode("tokens").alias("word"))
    word_counts = word_counts.groupBy("theme", "word").count()
    idf = ln((num_chats + 1) / F.sum("count").over(Window.partitionBy("word")))
    rank = row_number().over(
        Window.partitionBy("theme").orderBy(desc("weight"), "word")
    )
    ranked_words = word_counts.withColumn("weight", col("count") * idf).withColumn(
        "place", rank
    )
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    top_words = ranked_words.filter(col("place") <= _NUM_TOP_WORDS)
    return dict(top_words.groupBy("theme").agg(sorted_words).collect())
