"""Predict which pickups are likely to remain unpaid.

Payment behaviour depends on the tenant, so the features are the historical unpaid rates of a
pickup's container and of that container's tenants. They are the same for all pickups of a
container, so the regression can train on weighted per-container counts instead of the full log.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    isnotnull,
    lit,
    posexplode,
    try_divide,
)

from binledger.functions.dates import to_date_column
from binledger.operators.attribution import (
    get_container_users,
    is_unpaid,
    pickup_totals,
)
from binledger.operators.skew import skew_join
from binledger.sources.scratch import stage
from binledger.sources.store import Store
from binledger.sources.tables import Source, read_tables

log = logging.getLogger(__name__)

FIRST_SCORED_DAY = date(2025, 1, 1)
OUTCOME_MONTHS = 6

_FEATURES = ("container_habit", "worst_tenant_habit", "mean_tenant_habit")
_PRIOR_PICKUPS = 10
_AUC_DIGITS = 4


def predict_unpaid_pickups(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    since: date = FIRST_SCORED_DAY,
    outcome_months: int = OUTCOME_MONTHS,
) -> DataFrame:
    """Train on pickups dated before ``since`` and predict ``unpaid_risk`` from that date onward.

    Publishes the model, the scores, and their monthly AUC as ``unpaid_risk_quality``.
    """
    tables = read_tables(spark, source)
    store = Store(spark, out_dir)
    train_payment_risk(spark, tables, str(store.root), since, outcome_months)
    with store.publish() as draft:
        to_score = tables.pickups.filter(col("dump_date") >= to_date_column(since))
        scored = draft.replace(
            "unpaid_risk", score_pickups(spark, str(store.root), to_score)
        )
        metrics = draft.replace("unpaid_risk_quality", monthly_auc(scored))
    log.info(
        "mean monthly area under the ROC curve: %s", metrics.agg(avg("auc")).first()[0]
    )
    return scored.select("coming_out_id", "unpaid_risk")


def train_payment_risk(
    spark: SparkSession,
    source: Source,
    model_dir: str,
    cutoff: date,
    outcome_months: int = OUTCOME_MONTHS,
) -> None:
    """Fit the model on pickups dated before ``cutoff``, and publish it to ``model_dir``.

    Labels come from the last ``outcome_months`` and features from all earlier pickups. This
    temporal split mirrors scoring, where the saved features are used to predict future pickups.
    """
    tables = read_tables(spark, source)
    labelled = tables.pickups.filter(
        (col("dump_date") < to_date_column(cutoff)) & isnotnull("is_paid")
    )
    is_recent = col("dump_date") >= add_months(to_date_column(cutoff), -outcome_months)
    history = pickup_totals(labelled.withColumn("is_recent", is_recent), "is_recent")
    history = stage(
        history.select("trash_can_id", "is_recent", "pickups", "unpaid_pickups")
    )
    users = stage(get_container_users(tables))
    pickup_count, unpaid_count = (
        history.agg(F.sum("pickups"), F.sum("unpaid_pickups")).fillna(0).first()
    )
    base_rate = (unpaid_count + 1) / (pickup_count + 2)
    training_features = _build_container_features(
        history.filter("NOT is_recent"), users, base_rate
    )
    examples = history.filter("is_recent").join(
        training_features, "trash_can_id", "left"
    )
    model = _fit_logistic_regression(spark, examples, base_rate)
    with Store(spark, model_dir).publish() as draft:
        draft.replace(
            "payment_habits", _build_container_features(history, users, base_rate)
        )
        draft.notes["payment_risk_model"] = model


def score_pickups(spark: SparkSession, model_dir: str, pickups: DataFrame) -> DataFrame:
    """Add ``unpaid_risk`` from a saved model; unseen containers get the baseline risk."""
    snapshot = Store(spark, model_dir).latest()
    model = snapshot.notes["payment_risk_model"]
    terms = (
        coalesce(name, lit(0.0)) * weight for name, weight in model["weights"].items()
    )
    risk = 1 / (1 + exp(-sum(terms, lit(model["intercept"]))))
    with_features = skew_join(
        pickups, snapshot.read("payment_habits"), "trash_can_id", "left"
    )
    return with_features.select(*pickups.columns, risk.alias("unpaid_risk"))


def monthly_auc(scored: DataFrame) -> DataFrame:
    """Compute the ROC AUC per month. Scores are rounded to bound the window partition size."""
    buckets = scored.groupBy(
        "month", F.round("unpaid_risk", _AUC_DIGITS).alias("risk")
    ).agg(
        count_if(is_unpaid()).cast("double").alias("unpaid"),
        count_if("is_paid").cast("double").alias("paid"),
    )
    paid_below = (
        F.sum("paid").over(Window.partitionBy("month").orderBy("risk"))
        - col("paid") / 2
    )
    return (
        buckets.withColumn("ranked_right", col("unpaid") * paid_below)
        .groupBy("month")
        .agg(
            (F.sum("paid") + F.sum("unpaid")).cast("bigint").alias("flagged_pickups"),
            try_divide(F.sum("ranked_right"), F.sum("paid") * F.sum("unpaid")).alias(
                "auc"
            ),
        )
    )


def _build_container_features(
    history: DataFrame, users: DataFrame, base_rate: float
) -> DataFrame:
    """Build per-container features: smoothed log odds of non-payment relative to the base rate."""

    def log_odds_ratio(unpaid_count: Column, pickup_count: Column) -> Column:
        rate = (unpaid_count + _PRIOR_PICKUPS * base_rate) / (
            pickup_count + _PRIOR_PICKUPS
        )
        return F.log(rate / (1 - rate) * (1 - base_rate) / base_rate)

    unpaid_log_odds = log_odds_ratio(F.sum("unpaid_pickups"), F.sum("pickups"))
    containers = history.groupBy("trash_can_id").agg(
        unpaid_log_odds.alias("container_habit")
    )
    tenant_history = skew_join(users, history, "trash_can_id")
    tenants = tenant_history.groupBy("company_id").agg(unpaid_log_odds.alias("habit"))
    tenant_features = (
        skew_join(users, tenants, "company_id")
        .groupBy("trash_can_id")
        .agg(
            F.max("habit").alias("worst_tenant_habit"),
            avg("habit").alias("mean_tenant_habit"),
        )
    )
    return containers.dropna().join(tenant_features, "trash_can_id", "full")


def _fit_logistic_regression(
    spark: SparkSession, examples: DataFrame, base_rate: float
) -> dict:
    """Fit a logistic regression on per-container counts and return its intercept and weights."""
    # One pseudo-observation at the base rate keeps the fit defined when a class has no examples.
    prior = spark.range(1).select(
        lit(1).alias("pickups"), lit(base_rate).alias("unpaid_pickups")
    )
    class_counts = array(col("pickups") - col("unpaid_pickups"), "unpaid_pickups")
    weighted = (
        examples.unionByName(prior, allowMissingColumns=True)
        .fillna(0.0, list(_FEATURES))
        .select(*_FEATURES, posexplode(class_counts).alias("label", "weight"))
    )
    training = stage(weighted).withColumn(
        "features", array_to_vector(array(*_FEATURES))
    )
    model = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4).fit(
        training
    )
    weights = dict(zip(_FEATURES, model.coefficients.toArray().tolist()))
    return {"intercept": model.intercept, "weights": weights}
