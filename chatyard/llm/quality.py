"""Quality rules whose thresholds adapt to each language and source.

German words are longer than English ones and forums use more symbols than newspapers, so a fixed
threshold is wrong for most groups. Instead, thresholds are Tukey's outer fences, computed from each
signal's quartiles using sketches over all documents in the group. Unlike a fixed percentile, they
drop nothing from a clean group and still detect outliers when up to 25% of a group is low quality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    lit,
    map_from_entries,
    max_by,
    size,
    struct,
    try_divide,
    when,
)

from chatyard.llm.batches import text_column
from chatyard.llm.joins import skew_aware_join
from chatyard.llm.quantile_sketch import merge, estimate_quantiles, build_sketch
from chatyard.llm.rows import pack_row, unpack_row
from chatyard.llm.text_signals import COUNT_FIELDS, text_counts
from chatyard.staging import Staging, materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Distance from a quartile to its outlier threshold, in interquartile ranges (IQRs).
IQR_MULTIPLIER = 3.0


@dataclass(frozen=True)
class QualityRule:
    """An upper or two-sided bound on the ratio of two text counts."""

    name: str
    count: str
    per: str
    #: Minimum IQR, needed because the observed IQR is zero for sparse signals.
    least_range: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio from the row's ``counts`` struct, or null if it is undefined."""
        return try_divide(col("counts")[self.count], col("counts")[self.per])


RULES = (
    QualityRule(
        "word_length", "word_chars", "n_words", least_range=0.6, two_sided=True
    ),
    QualityRule("symbols", "n_symbols", "n_words", least_range=0.04),
    QualityRule("punctuation", "n_punctuation", "n_words", least_range=0.15),
    QualityRule("capitals", "n_upper_words", "n_words", least_range=0.08),
    QualityRule("letterless_words", "n_letterless_words", "n_words", least_range=0.08),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", least_range=0.1),
    QualityRule("repetition", "n_repeat_words", "n_words", least_range=0.06),
    QualityRule("echoes", "n_echo_words", "n_words", least_range=0.1),
)


def evaluate_quality(
    docs: DataFrame,
    groups: Sequence[str] = ("lang", "source"),
    rules: Sequence[QualityRule] = RULES,
    min_group_size: int = 50,
) -> DataFrame:
    """Replace ``text`` with its :func:`~chatyard.llm.text_signals.text_counts` and rule results.

    ``base_failed`` is true if a text has fewer than ten words (including null or empty text) or
    more than 20% of its words are repetition. These texts are excluded when computing thresholds.
    ``broken_rules`` lists the rules whose thresholds a text violates; a value exactly on a
    threshold passes. ``kept`` is true if the text passes the base check and every rule.

    A group with fewer than ``min_group_size`` documents falls back to sketches rolled up over its
    last key: by default its language, then the whole corpus. Null is treated as a regular language
    or source. Duplicate rows are counted separately.
    """
    return _apply_quality_rules(
        docs, pack_row(docs, without="text"), groups, rules, min_group_size
    )


def drop_low_quality(
    docs: DataFrame,
    groups: Sequence[str] = ("lang", "source"),
    rules: Sequence[QualityRule] = RULES,
    min_group_size: int = 50,
) -> DataFrame:
    """Return the input rows that pass :func:`evaluate_quality`, unchanged."""
    nested_row = struct(pack_row(docs).alias("doc")).alias("row")
    return (
        _apply_quality_rules(docs, nested_row, groups, rules, min_group_size)
        .filter("kept")
        .select("doc.*")
    )


def _apply_quality_rules(
    docs: DataFrame,
    row: Column,
    groups: Sequence[str],
    rules: Sequence[QualityRule],
    min_group_size: int,
) -> DataFrame:
    group_key = array(*(col(key).cast("string") for key in groups)).cast(
        "array<string>"
    )
    n_words = col("counts.n_words")
    n_repeat_words = col("counts.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )

    with Staging(docs.sparkSession) as staging:
        doc_metrics = staging.keep(
            docs.select(
                row,
                group_key.alias("group"),
                text_counts(text_column()).alias("counts"),
            )
        )
        signals = create_map(
            *(x for rule in rules for x in (lit(rule.name), rule.value()))
        )
        values = doc_metrics.filter(~base_failed).select(
            "group", explode(signals).alias("rule", "x")
        )
        sketches = staging.keep(build_sketch(values, ["group", "rule"], "x"))
        quartiles = staging.keep(
            _compute_quartiles(sketches, len(groups), min_group_size)
        )

        violations = array_compact(
            array(*(when(_is_outlier(r), r.name) for r in rules))
        )
        evaluated = unpack_row(
            skew_aware_join(doc_metrics, quartiles, "group", "size"),
            **{name: col("counts")[name] for name in COUNT_FIELDS},
            base_failed=base_failed,
            broken_rules=violations,
            kept=~base_failed & (size(violations) == 0),
        )
        return materialize(evaluated, "quality")


def _compute_quartiles(
    sketches: DataFrame, n_keys: int, min_group_size: int
) -> DataFrame:
    """Return each group's ``size`` and the ``quartiles`` of its finest rollup with enough texts."""
    rollup_keys = explode(
        array(*(F.slice("group", 1, length) for length in range(n_keys + 1)))
    )
    rollup_sketches = merge(sketches.withColumn("pool", rollup_keys), ["pool", "rule"])
    estimates = estimate_quantiles(
        rollup_sketches, ["pool", "rule"], lower=0.25, upper=0.75
    )
    eligible = estimates.filter((col("count") >= min_group_size) | (size("pool") == 0))
    by_rule = map_from_entries(collect_list(struct("rule", struct("lower", "upper"))))
    quartiles = eligible.groupBy("pool").agg(
        by_rule.alias("quartiles"), F.max("count").alias("count")
    )

    sizes = (
        sketches.groupBy("group")
        .agg(F.sum("count").alias("size"))
        .withColumn("pool", rollup_keys)
    )
    finest_quartiles = max_by("quartiles", when(col("count").isNotNull(), size("pool")))
    candidates = skew_aware_join(sizes, quartiles, "pool", "count")
    return candidates.groupBy("group", "size").agg(finest_quartiles.alias("quartiles"))


def _is_outlier(rule: QualityRule) -> Column:
    q1, q3 = (col("quartiles")[rule.name][field] for field in ("lower", "upper"))
    margin = IQR_MULTIPLIER * greatest(q3 - q1, lit(rule.least_range))
    too_high = rule.value() > q3 + margin
    return too_high | (rule.value() < q1 - margin) if rule.two_sided else too_high
