"""Predict the risk that the platform rejects an ad, based on its text and missing fields."""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adreport.folders import materialize
from adreport.operators.runs import parse_date
from adreport.sinks.warehouse import Warehouse
from adreport.sources.tables import Tables
from adreport.streams import ADS

_TEXT_FIELDS = ("name", "tagline", "advertiser_name", "call_to_action.text")
_OPTIONAL_FIELDS = (
    *_TEXT_FIELDS,
    "call_to_action.clickthrough_url",
    "assets.asset_id",
    "assets.companion_asset_id",
    "assets.logo_asset_id",
)
_FEATURE_COUNT = 2**15
# L2 penalty strength. It is divided by the example count, so it weakens as the training set grows.
_REGULARIZATION = 3.0


def _extract_terms() -> Column:
    """Build an array of terms from text field tokens, measurement partners and missing-field indicators."""
    word_terms = (
        rf"transform(regexp_extract_all(lower({name}), r'[\p{{L}}\p{{N}}]+', 0), word -> '{name}=' || word)"
        for name in _TEXT_FIELDS
    )
    partner_terms = "transform(third_party_tracking, link -> 'partner=' || link.measurement_partner)"
    missing_flags = (
        f"IF(trim({name}) != '', NULL, 'no {name}')" for name in _OPTIONAL_FIELDS
    )
    arrays = (
        f"coalesce({expr}, array())"
        for expr in (*word_terms, partner_terms, f"array({', '.join(missing_flags)})")
    )
    return F.expr(f"array_compact(concat({', '.join(arrays)}))")


def rejection_examples(ads: DataFrame) -> DataFrame:
    """Return each ad's ``terms`` and ``rejected`` label, which is null until it has a review outcome."""
    rejected = (
        F.when(F.col("status") == "REJECTED", True)
        .when(F.col("status").isin("ACTIVE", "COMPLETED", "ARCHIVED"), False)
        .alias("rejected")
    )
    return ads.select(
        F.col("id").alias("ad_id"),
        "created_at",
        rejected,
        _extract_terms().alias("terms"),
    )


def _with_features(examples: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_FEATURE_COUNT, binary=True
    )
    return hasher.transform(examples)


def train_rejection(examples: DataFrame, warehouse: Warehouse) -> None:
    """Fit a logistic regression to the labeled examples and publish it."""
    labeled_df = examples.filter("rejected IS NOT NULL").selectExpr(
        "terms", "double(rejected) AS label"
    )
    # One empty example per class keeps the intercept finite if either or both classes are missing.
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "array()", "double(id)"
    )
    classifier = LogisticRegression(
        regParam=_REGULARIZATION / (labeled_df.count() + 2),
        standardization=False,
        maxIter=50,
        tol=1e-3,
    )
    model_dir = f"_models/ad_rejection_{uuid.uuid4().hex}"
    classifier.fit(_with_features(labeled_df.union(pseudo_examples))).save(
        f"{warehouse.root.path}/{model_dir}"
    )
    warehouse.publish(ad_rejection_model=model_dir)


def predict_rejection(examples: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``risk`` from a published model."""
    model_dir = warehouse.progress["ad_rejection_model"]
    model = LogisticRegressionModel.load(f"{warehouse.root.path}/{model_dir}")
    risk = vector_to_array(F.col("probability"))[1].alias("risk")
    return model.transform(_with_features(examples)).select(*examples.columns, risk)


def ad_rejection_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2025-11-01",
) -> DataFrame:
    """Train on labeled ads created before ``cutoff``, save the model, and score the rest."""
    is_train = F.coalesce(F.col("created_at") < F.lit(parse_date(cutoff)), F.lit(False))
    examples = materialize(rejection_examples(Tables(spark, data_dir).current(ADS)))
    warehouse = Warehouse(spark, output_dir)
    train_rejection(examples.filter(is_train), warehouse)
    return predict_rejection(examples.filter(~is_train), warehouse).select(
        "ad_id", "rejected", "risk"
    )
