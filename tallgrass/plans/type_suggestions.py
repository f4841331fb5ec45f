"""Suggesting a type for creatures whose documents list none.

A multinomial logistic regression is trained with Spark ML's distributed
optimiser on creatures that have current types: one example per creature and
type, with features from the creature's current height and weight, its six
current base stats and the set of moves it learns (hashed into a fixed-width
binary vector). Before it is used, the model is scored on a held-out fifth of
the typed creatures against the simplest alternative, always suggesting the
most common type; when it does not beat that prior (the features carry no
signal about types), the prior is suggested instead, with its frequency as the
probability. Creatures with no current type get the suggestion.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallgrass.plans.current import STAT_NAMES, current_base_stats, stats_wide, upsert_current_entities
from tallgrass.session import checkpoint_root

MOVE_FEATURES = 1 << 12
NUMERIC = ("height", "weight", *STAT_NAMES)


def creature_features(info: DataFrame, base_stats: DataFrame, moves: DataFrame) -> DataFrame:
    """One row per current creature: id, name, types, numeric columns and its move ids."""
    current = upsert_current_entities(info).select("id", "name", "height", "weight", "types")
    stats = stats_wide(current_base_stats(base_stats), STAT_NAMES).select("id", *STAT_NAMES)
    learned = (moves.select(F.col("learned_by").alias("name"), F.col("move_id").cast("string").alias("move"))
               .distinct().groupBy("name").agg(F.collect_list("move").alias("moves")))
    joined = current.join(stats, "id", "left").join(learned, "name", "left")
    return joined.select(
        "id", "name", "types",
        *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC),
        F.coalesce("moves", F.array().cast("array<string>")).alias("moves"))


def _examples(features: DataFrame) -> DataFrame:
    return features.where(F.size("types") > 0).select("*", F.explode("types").alias("type"))


def _fit(examples: DataFrame) -> PipelineModel:
    return Pipeline(stages=[
        StringIndexer(inputCol="type", outputCol="label"),
        HashingTF(inputCol="moves", outputCol="move_vec", numFeatures=MOVE_FEATURES, binary=True),
        VectorAssembler(inputCols=[*NUMERIC, "move_vec"], outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=40, tol=1e-4, regParam=0.05, standardization=True),
    ]).fit(examples)


@dataclass
class TypeSuggester:
    """A fitted model, or None when the most common type is the better suggestion."""

    model: PipelineModel | None
    prior_type: str
    prior_share: float
    held_out_accuracy: float
    prior_accuracy: float


def _score(model: PipelineModel, creatures: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    scored = model.transform(creatures.withColumn("type", F.lit(labels[0])))
    named = IndexToString(inputCol="prediction", outputCol="suggested_type", labels=labels).transform(scored)
    return named.select("id", "name", "types", "suggested_type",
                        F.array_max(vector_to_array(F.col("probability"))).alias("probability"))


def _hit_rate(suggested: DataFrame) -> float:
    row = suggested.agg(F.avg(F.array_contains("types", F.col("suggested_type")).cast("double"))).first()
    return float(row[0] or 0.0)


def train_type_model(features: DataFrame, seed: int = 29) -> TypeSuggester:
    """Fit on typed creatures; keep the model only if it beats the prior on held-out creatures."""
    typed = features.where(F.size("types") > 0)
    fit_part, held_out = typed.randomSplit([0.8, 0.2], seed=seed)
    counts = _examples(typed).groupBy("type").count()
    top = counts.orderBy(F.desc("count"), "type").first()
    prior_type = top["type"]
    prior_share = top["count"] / typed.count()
    model = _fit(_examples(fit_part))
    model_accuracy = _hit_rate(_score(model, held_out))
    prior_accuracy = _hit_rate(held_out.withColumn("suggested_type", F.lit(prior_type)))
    chosen = model if model_accuracy > prior_accuracy else None
    return TypeSuggester(chosen, prior_type, prior_share, model_accuracy, prior_accuracy)


def suggest_types(suggester: TypeSuggester, creatures: DataFrame) -> DataFrame:
    """(id, name, suggested_type, probability, method) for the given creatures."""
    if suggester.model is None:
        return creatures.select("id", "name", F.lit(suggester.prior_type).alias("suggested_type"),
                                F.lit(suggester.prior_share).alias("probability"),
                                F.lit("most_common").alias("method"))
    return _score(suggester.model, creatures).select(
        "id", "name", "suggested_type", "probability", F.lit("model").alias("method"))


def predict_missing_types(info: DataFrame, base_stats: DataFrame, moves: DataFrame) -> DataFrame:
    """Suggested types for the creatures with no current type.

    The feature table (one row per creature) is checkpointed to the shared
    checkpoint folder once, since fitting, validation and scoring each read it.
    """
    checkpoint_root(info.sparkSession)
    features = creature_features(info, base_stats, moves).checkpoint(eager=True)
    suggester = train_type_model(features)
    return suggest_types(suggester, features.where(F.size("types") == 0))
