"""Type suggestions: never worse than the most common type on held-out creatures,
and able to learn a type that the moves determine."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallgrass import queries
from tallgrass.plans.current import STAT_NAMES
from tallgrass.plans.type_suggestions import creature_features, suggest_types, train_type_model
from tallgrass.sources.tables import Warehouse


def _accuracy(suggested, truth):
    joined = suggested.join(truth.select("id", "types"), "id")
    return joined.where(F.array_contains("types", F.col("suggested_type"))).count() / joined.count()


def test_held_out_accuracy_not_below_the_prior(spark, sf01):
    wh = Warehouse.from_folder(spark, sf01)
    features = creature_features(wh.info, wh.base_stats, wh.moves).cache()
    typed = features.where(F.size("types") > 0)
    train, test = typed.randomSplit([0.8, 0.2], seed=17)
    suggester = train_type_model(train)
    majority = (train.select(F.explode("types").alias("t")).groupBy("t").count()
                .orderBy(F.desc("count"), "t").first()["t"])
    baseline = test.where(F.array_contains("types", majority)).count() / test.count()
    assert _accuracy(suggest_types(suggester, test), test) >= baseline


def test_learns_types_the_moves_determine(spark):
    rng = random.Random(5)
    rows = []
    # Made-up creatures: 'ember' ones learn move 1, 'tide' ones move 2, plus random noise moves.
    for i in range(400):
        t = "ember" if i % 3 else "tide"
        moves = [str(1 if t == "ember" else 2)] + [str(rng.randint(10, 60)) for _ in range(3)]
        rows.append((i, f"c{i}", [t], *[float(rng.randint(1, 200)) for _ in range(8)], moves))
    schema = ("id bigint, name string, types array<string>, "
              + ", ".join(f"{c} double" for c in ("height", "weight", *STAT_NAMES)) + ", moves array<string>")
    features = spark.createDataFrame(rows, schema)
    train, test = features.randomSplit([0.75, 0.25], seed=3)
    suggester = train_type_model(train)
    assert suggester.model is not None
    assert _accuracy(suggest_types(suggester, test), test) > 0.95


def test_suggestions_cover_untyped_creatures(spark, sf01):
    got = queries.predict_missing_types(spark, sf01)
    untyped = queries.upsert_current_entities(spark, sf01).where(F.size("types") == 0)
    assert sorted(r.id for r in got.collect()) == sorted(r.id for r in untyped.collect())
    assert got.where((F.col("probability") <= 0) | (F.col("probability") > 1)).count() == 0
