"""Sets of moves that many creatures learn together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def moves_learned_together(moves: DataFrame, min_percent: float = 2) -> DataFrame:
    """Sets of two or more moves that at least ``min_percent`` percent of all learners learn.

    Returns (move_ids, n_moves, n_learners, lift). ``lift`` compares the share of learners
    that learn the whole set with what independent moves would give, so 1 means chance. All
    loads count, repeated rows do not.

    Moves that too few learn are left out before a learner's moves are put together.
    Frequent sets are then mined by parallel FP-growth, which deals the sets by their rarest
    move; a move that nearly all learn so adds to every task and fills none.
    """
    learned = moves.where("learned_by IS NOT NULL AND move_id IS NOT NULL").select("learned_by", "move_id").distinct()
    n_learners = moves.select(F.count_distinct("learned_by")).first()[0]
    least = min_percent * n_learners / 100
    # No more moves than a learner has on average, times 100 / min_percent.
    shares = {row.move_id: row.n / n_learners for row in learned.groupBy("move_id").agg(F.count("*").alias("n")).where(F.col("n") >= least).collect()}
    if not shares:
        return moves.sparkSession.createDataFrame([], "move_ids array<bigint>, n_moves int, n_learners bigint, lift double")
    share_of = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    frequent = moves.sparkSession.createDataFrame(list(shares.items()), "move_id bigint, share double")
    baskets = learned.join(F.broadcast(frequent), "move_id").groupBy("learned_by").agg(F.collect_set("move_id").alias("items"))
    # The miner compares with a rounded share of the learners it sees; the exact bound follows.
    n_baskets = baskets.count()
    found = FPGrowth(minSupport=max(0.0, (least - 0.5) / n_baskets), minConfidence=1.0).fit(baskets).freqItemsets
    by_chance = F.aggregate("items", F.lit(1.0), lambda product, move: product * share_of[move])
    return found.where((F.size("items") > 1) & (F.col("freq") >= least)).select(
        F.array_sort("items").alias("move_ids"), F.size("items").alias("n_moves"), F.col("freq").alias("n_learners"),
        (F.col("freq") / n_learners / by_chance).alias("lift"))
