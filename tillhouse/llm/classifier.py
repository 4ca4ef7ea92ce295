"""A quality classifier: boosted trees over text statistics, fitted on a bounded sample and applied to every text."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.boosting import BoostingParams, BoostedTrees, grow_forest
from tillhouse.llm.documents import materialize_and_count
from tillhouse.llm.text_statistics import FEATURE_NAMES, compute_statistics
from tillhouse.llm.workers import make_arrow_udf, in_slices

MAX_TRAINING_ROWS = 50_000


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Train on at most `max_rows` labeled documents to predict the `label` column of `labels`, joined on `doc_id`.

    Sampling is deterministic by id hash, and only the sample's features are collected, not its texts. Rows with a
    null id or a label other than 0 or 1 are ignored. Multiple labels for one id are averaged, and an id with
    multiple texts counts once. If no documents are labeled, every score is 0.5.
    """
    sample = _sample_targets(docs, labels, label, max_rows)
    features_udf = make_arrow_udf(
        docs.sparkSession, partial(in_slices, _packed_statistics), "binary"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "target", features_udf("text").alias("features"))
        .groupBy("doc_id", "target")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features, _ = arrays.unpack_binary(examples["features"], np.float32)
    return grow_forest(
        features.reshape(-1, len(FEATURE_NAMES)),
        examples["target"].to_numpy(),
        boosting,
    )


def with_score(docs: DataFrame, model: BoostedTrees, name: str = "score") -> DataFrame:
    """Add the predicted probability of label 1 as column `name`, replacing any existing column of that name.

    The score depends only on the full text, so identical texts score the same. Null text is scored as empty.
    """

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(compute_statistics(texts)))

    return docs.withColumn(
        name,
        make_arrow_udf(docs.sparkSession, partial(in_slices, predict), "double")(
            "text"
        ),
    )


def _sample_targets(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    targets = (
        labels.filter(F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("target"))
    )
    targets, count = materialize_and_count(
        targets.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Pre-filter so the top-k does not collect `max_rows` rows from every partition.
    candidates = targets.filter(sample_key * count <= 1.1 * max_rows + 100)
    return candidates.orderBy(sample_key, "doc_id").limit(max_rows)


def _packed_statistics(texts: pa.Array) -> pa.Array:
    return arrays.pack_binary(
        compute_statistics(texts).ravel(), np.full(len(texts), len(FEATURE_NAMES))
    ).cast(pa.binary())
