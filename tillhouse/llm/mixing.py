"""Mix sources according to target weights, using only built-in Spark expressions.

Each source gets a word budget. It is repeated for as many full epochs as fit, followed by a partial epoch in
seeded random order that stops at the exact word where the budget runs out. This cutoff is found by range-sorting
document keys and sizes and taking a running sum across the ranges, so a large source is spread over many tasks.
Texts are never sorted: a document is selected by comparing its key with its source's cutoff.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    SPACE,
    WORD,
    doc_key,
    join_lookup,
    temp_column_name,
    materialize_and_count,
    text_or_empty,
)
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.ordered import running_sum, scan
from tillhouse.scratch import materialize

Weighting = Callable[[DataFrame], DataFrame]
"""Adds a `weight` column to a DataFrame of `source` and `source_size`, with one row per source."""


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        with_null_flag = sources.withColumn("unnamed", F.isnull("source"))
        ranked = scan(
            with_null_flag, order=["unnamed", "source"], rank=running_sum(F.lit(1))
        )
        index = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            F.lit([float(weight) for weight in weights])[index].alias("weight"),
        )

    return assign_weights


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings: `share` times the corpus word count, split by weight and capped at `max_epochs` per source.

    A capped source's shortfall is redistributed to the others by weight. Null and non-positive weights count as 0.
    """

    weighting: Weighting
    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or self.max_epochs <= 0:
            raise ValueError(
                "share must not be negative, and max_epochs must be positive"
            )


def plan_mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each row's `doc_id`, `size` in words, `source_size`, source `target`, `taken` and `source`.

    `taken` is the number of words sampled, including repeats. Per source it sums to the target, rounded to a
    whole word. A null source is treated like any other, and null or empty text has size 0. Rows with the same
    source, id and text share a sort key; if the cutoff falls on that key, they split the remaining
    words evenly, rounded down. Other columns are ignored, and empty input gives empty output.
    """
    doc_sizes = materialize(_count_doc_words(docs, config.seed))
    cutoffs, source_count = _compute_cutoffs(doc_sizes, config)
    cutoff = F.col("cut")
    return join_lookup(doc_sizes, cutoffs, ["group"], source_count).select(
        "doc_id",
        "size",
        "cut.source_size",
        "cut.target",
        (
            cutoff["epochs"] * F.col("size")
            + _partial_epoch_words(cutoff, F.col("key"), F.col("size"))
        ).alias("taken"),
        "group.source",
    )


def mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Build the mixed corpus described by `plan_mix`, emitting each row once per `epoch` in which it is sampled.

    The document at a source's cutoff is truncated after the last word within the budget. Texts with no words
    are dropped. Other columns are preserved, except that an existing `epoch` column is overwritten.
    """
    cutoffs, source_count = _compute_cutoffs(
        materialize(_count_doc_words(docs, config.seed)), config
    )
    lookup_col = temp_column_name()
    key_col = temp_column_name()
    cutoff = F.col(lookup_col)["cut"]
    key = F.col(key_col)
    lookup = broadcast_if_small(
        cutoffs.select(F.struct("*").alias(lookup_col)), source_count
    )
    keyed_docs = docs.filter(F.col("text").rlike(WORD)).withColumn(
        key_col, _random_key(config.seed)
    )
    keyed_docs = keyed_docs.join(
        lookup, F.col("source").eqNullSafe(F.col(lookup_col)["group"]["source"]), "left"
    )

    at_cutoff = key == cutoff["key"]
    partial_epoch = F.when(
        (key < cutoff["key"]) | (at_cutoff & (cutoff["words"] > 0)), 1
    ).otherwise(0)
    epoch_count = (cutoff["epochs"] + partial_epoch).cast("int")
    repeated = keyed_docs.withColumn(
        "epoch", F.explode(F.when(epoch_count > 0, F.sequence(F.lit(1), epoch_count)))
    )
    spaced_words = F.regexp_extract_all("text", F.lit(rf"\G{SPACE}*+{WORD}"), 0)
    truncated = F.array_join(F.slice(spaced_words, 1, cutoff["words"].cast("int")), "")
    text = F.when(at_cutoff & (F.col("epoch") > cutoff["epochs"]), truncated).otherwise(
        F.col("text")
    )
    return repeated.withColumn("text", text).drop(lookup_col, key_col)


def _random_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_key())


def _count_doc_words(docs: DataFrame, seed: int) -> DataFrame:
    # Wrap the source in a struct to get a null-safe join key.
    return docs.select(
        "doc_id",
        F.struct(F.col("source").alias("source")).alias("group"),
        _random_key(seed).alias("key"),
        F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"),
    )


def _partial_epoch_words(cutoff: Column, key: Column, size: Column) -> Column:
    """Return the number of words a document contributes to the partial epoch."""
    return (
        F.when(key < cutoff["key"], size)
        .when(key == cutoff["key"], F.least(cutoff["words"], size))
        .otherwise(0)
    )


def _compute_cutoffs(
    doc_sizes: DataFrame, config: MixtureConfig
) -> tuple[DataFrame, int]:
    """Compute each source's full `epochs`, the `key` where its partial epoch stops, and the `words` sampled there."""
    budgets, source_count = _compute_budgets(doc_sizes, config)
    aggregations = F.sum("size").alias("size"), F.count("*").alias("rows")
    key_totals = doc_sizes.filter("size > 0").groupBy("group", "key").agg(*aggregations)
    running_totals = scan(
        key_totals, by=["group"], order=["key"], reached=running_sum(F.col("size"))
    )
    cutoff_keys = (
        join_lookup(
            running_totals, budgets.select("group", "rest"), ["group"], source_count
        )
        .filter("reached - size < rest AND rest <= reached")
        .selectExpr("group", "key", "(rest - (reached - size)) DIV rows AS words")
    )
    cutoff = F.struct("source_size", "target", "epochs", "key", "words").alias("cut")
    return (
        materialize(
            join_lookup(budgets, cutoff_keys, ["group"], source_count).select(
                "group", cutoff
            )
        ),
        source_count,
    )


def _compute_budgets(
    doc_sizes: DataFrame, config: MixtureConfig
) -> tuple[DataFrame, int]:
    totals = doc_sizes.groupBy("group.source").agg(F.sum("size").alias("source_size"))
    sources, source_count = materialize_and_count(
        config.weighting(materialize(totals)).select(
            F.struct("source").alias("group"),
            "source_size",
            F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
            (F.col("source_size") * float(config.max_epochs)).alias("most"),
        )
    )
    target = F.least(
        "most", F.col("weight") * _solve_words_per_weight(sources, config.share)
    )
    budget = F.least(F.round(target).cast("long"), F.floor("most"))
    budgets = sources.withColumns({"target": target, "budget": budget}).selectExpr(
        "group",
        "source_size",
        "target",
        "budget DIV greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS rest",
    )
    return budgets, source_count


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Find the words per unit of weight by water-filling: raise it until uncapped sources cover the shortfall."""
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight > F.col("most")
        total_words, capped_count, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("most")).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (share * total_words - capped_words) / uncapped_weight
        )
        prev_capped_count = capped_count
