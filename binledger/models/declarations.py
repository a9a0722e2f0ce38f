"""Association rules and recommendations based on the waste types that tenants declare."""

from __future__ import annotations

import logging
import math
from fractions import Fraction

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    from_json,
    isnotnull,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from binledger.operators.attribution import get_valid_links
from binledger.operators.skew import skew_join
from binledger.sources.scratch import stage
from binledger.sources.store import Store
from binledger.sources.tables import Source, Tables, read_tables

log = logging.getLogger(__name__)

# Pseudo-count added to the denominator of co-occurrence rates to shrink those of rare types.
_SMOOTHING_TENANTS = 3


def get_declared_types(tables: Tables) -> DataFrame:
    """Return each tenant's ``types`` in ascending order; the catalogue size bounds each array."""
    links = get_valid_links(tables, "waste_companies", "companies", "type_of_waste")
    types = sort_array(collect_list("waste_id")).alias("types")
    return links.groupBy(col("company_id").alias("id")).agg(types)


def waste_type_rules(
    spark: SparkSession,
    source: Source,
    fewest_companies: int = 3,
    least_share: Fraction = Fraction(1, 100),
    least_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules: tenants declaring all of ``given_ids`` also declare ``waste_id``."""
    baskets = stage(get_declared_types(read_tables(spark, source)))
    tenant_count = baskets.count()
    min_count = max(fewest_companies, math.ceil(least_share * tenant_count))
    # FPGrowth rounds minSupport * count up; subtract 0.5 so the threshold is exactly min_count.
    min_support = min((min_count - 0.5) / max(tenant_count, 1), 1.0)
    training = baskets if min_count <= tenant_count else baskets.limit(0)
    fp_growth = FPGrowth(
        itemsCol="types", minSupport=min_support, minConfidence=least_confidence
    )
    return fp_growth.fit(training).associationRules.select(
        sort_array("antecedent").alias("given_ids"),
        col("consequent")[0].alias("waste_id"),
        F.round(col("support") * tenant_count).cast("bigint").alias("companies"),
        "confidence",
        "lift",
    )


def suggest_undeclared_waste(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    count: int = 5,
    hold_out: bool = True,
) -> DataFrame:
    """Suggest the ``count`` undeclared waste types that each tenant is most likely to produce.

    A candidate's score is its highest co-occurrence rate with any of the tenant's declared types.
    Any remaining slots are filled with the most popular types.

    With ``hold_out``, one type is held out for every tenant that has three or more, and
    ``suggestion_hit_rate`` reports how often it is suggested, alongside a popularity baseline.
    """
    tables = read_tables(spark, source)
    held_out_type = col("types")[pmod("id", size("types")).cast("int")]
    tenants = stage(
        get_declared_types(tables)
        .withColumn("hidden", when(lit(hold_out) & (size("types") >= 3), held_out_type))
        .withColumn("types", array_except("types", array("hidden")))
    )
    type_counts = (
        tenants.select(explode("types").alias("waste_id")).groupBy("waste_id").count()
    )
    catalogue = (
        tables["type_of_waste"].select("waste_id").join(type_counts, "waste_id", "left")
    )
    popular_types = (
        catalogue.fillna(0).agg(_collect_ranked("count")["waste_id"]).scalar()
    )
    candidates = array_union(coalesce("likeliest", "common"), "common")
    suggestions = (
        tenants.join(_recommend_types(tenants, count), "id", "left")
        .withColumn("common", _top_undeclared(popular_types, count))
        .select(
            "id", "hidden", "common", F.slice(candidates, 1, count).alias("suggested")
        )
    )
    with Store(spark, out_dir).publish() as draft:
        suggestions = draft.replace("waste_suggestions", suggestions)
        log.info(
            "hit rates: %s",
            draft.replace(
                "suggestion_hit_rate", _compute_hit_rates(suggestions)
            ).first(),
        )
    exploded = suggestions.select(
        "id", posexplode("suggested").alias("place", "waste_id")
    )
    return exploded.select("id", (col("place") + 1).alias("num"), "waste_id")


def _recommend_types(tenants: DataFrame, count: int) -> DataFrame:
    """Rank each tenant's undeclared types by score.

    Each of the overall top ``count`` is in the top ``count`` of some declared type, so it is safe
    to prune the candidates to that many per type.
    """
    declared = tenants.withColumn("given", explode("types"))
    position = array_position("companions", col("waste_id")).cast("int")
    return (
        skew_join(declared, stage(_compute_cooccurrence(tenants)), "given")
        .withColumn("waste_id", explode(_top_undeclared(col("companions"), count)))
        .groupBy("id", "waste_id")
        .agg(F.max(element_at("shares", position)).alias("score"))
        .groupBy("id")
        .agg(_collect_ranked("score")["waste_id"].alias("likeliest"))
    )


def _compute_cooccurrence(tenants: DataFrame) -> DataFrame:
    """Return each ``given`` type's co-occurring types and their smoothed rates (``shares``).

    Declarations are summed as sparse vectors to avoid shuffling pairs of types.
    """
    tokenized = tenants.withColumn("words", col("types").cast("array<string>"))
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="vector", vocabSize=2**31 - 1
    ).fit(tokenized)
    waste_ids = from_json(lit(f"[{','.join(vectorizer.vocabulary)}]"), "array<bigint>")
    cooccurrence_counts = vector_to_array(Summarizer.sum(col("vector")))
    share = col("together") / (col("tenants") + _SMOOTHING_TENANTS)
    return (
        vectorizer.transform(tokenized)
        .select(explode("types").alias("given"), "vector")
        .groupBy("given")
        .agg(F.count("*").alias("tenants"), cooccurrence_counts.alias("counts"))
        .select("given", "tenants", posexplode("counts").alias("index", "together"))
        .filter(col("together") > 0)
        .select(
            "given", waste_ids[col("index")].alias("waste_id"), share.alias("share")
        )
        .groupBy("given")
        .agg(_collect_ranked("share").alias("ranked"))
        .selectExpr("given", "ranked.waste_id AS companions", "ranked.share AS shares")
    )


def _top_undeclared(ranked_types: Column, count: int) -> Column:
    candidates = F.slice(ranked_types, 1, size("types") + count)
    return F.slice(array_except(candidates, "types"), 1, count)


def _collect_ranked(score_column: str) -> Column:
    """Collect a group's waste IDs and scores, highest first; the catalogue size bounds the array."""
    entry = struct((-col(score_column)).alias("descending"), "waste_id", score_column)
    return sort_array(collect_list(entry))


def _compute_hit_rates(suggestions: DataFrame) -> DataFrame:
    def hit_rate(column: str) -> Column:
        return avg(array_contains(column, col("hidden")).cast("int"))

    return suggestions.filter(isnotnull("hidden")).agg(
        F.count("*").alias("hidden_types"),
        hit_rate("suggested").alias("hit_rate"),
        hit_rate("common").alias("commonest_types_hit_rate"),
    )
