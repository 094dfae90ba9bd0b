"""Recommend unplayed items with collaborative filtering.

Matrix factorization gives each listener a latent vector, k-means clusters the vectors, and items are ranked
by listener count within each cluster. Users are never scored against the whole catalogue: for a user who has
played n items, the best unplayed ones are within the top n + count of their cluster's ranking.
"""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, ceil, col, lit, row_number

from playmart.folders import cached, materialize
from playmart.operators.joins import force_shuffle_join
from playmart.operators.numbering import number_rows
from playmart.session import run_concurrently
from playmart.sources.tables import TableSpec

RECOMMENDATIONS = TableSpec(
    "user_id bigint, item_rank int, content_id bigint", key=("user_id", "item_rank")
)

_NUM_LATENT_FACTORS = 16
_MAX_BLOCKS = 1000
_PAIRS_PER_TASK = 500_000
# Identifies the global ranking, the fallback when a user's cluster has too few unplayed items.
_GLOBAL_CLUSTER_ID = 2**31 - 1


def recommend_items(
    events: DataFrame,
    count: int = 10,
    groups: int = 24,
    shard_pairs: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Recommend up to `count` items per listener, from those that others have played and they have not.

    Listeners form up to `groups` clusters (minimum two). ALS processes all interactions of a user or item in one
    task, so any with more than `shard_pairs` interactions is split into shards to limit skew.
    """
    interactions = materialize(
        events.select("user_id", "content_id").distinct(), "heard"
    )
    if interactions.isEmpty():
        return interactions.to(RECOMMENDATIONS.schema)
    listeners = _cluster_listeners(interactions, groups, shard_pairs, seed)
    return get_top_unplayed_items(interactions, listeners, count)


def get_top_unplayed_items(
    interactions: DataFrame, listeners: DataFrame, count: int
) -> DataFrame:
    """Return each listener's top `count` unplayed items from their `taste` cluster, then from the global ranking.

    Each listener row fans out into many candidates, which Spark cannot estimate from the input size. The
    partition count is therefore derived from the number of pairs, and listeners are hashed into as many salt buckets.
    """
    (n_pairs,) = listeners.selectExpr(f"sum(3 * items_heard + {2 * count})").first()
    n_partitions = max(
        interactions.sparkSession.sparkContext.defaultParallelism,
        -(-n_pairs // _PAIRS_PER_TASK),
    )

    # Ranks are bucketed by powers of two, so fetching the top N is an equi-join.
    join_keys = ["taste", "section", "slice"]
    user_buckets = listeners.selectExpr(
        "user_id",
        f"pmod(xxhash64(user_id), {n_partitions}) AS slice",
        f"items_heard + {count} AS last_place",
        f"explode(array(taste, {_GLOBAL_CLUSTER_ID})) AS taste",
    ).selectExpr(
        "*", f"explode(sequence(1, {_rank_bucket_expr('last_place')})) AS section"
    )
    salted_rankings = (
        user_buckets.select(join_keys)
        .distinct()
        .join(
            force_shuffle_join(_build_item_rankings(interactions, listeners)),
            ["taste", "section"],
        )
    )
    # Positions are 1-based, so 0 is a sentinel for items already played.
    candidates = (
        user_buckets.repartition(n_partitions, *join_keys)
        .join(
            force_shuffle_join(salted_rankings.repartition(n_partitions, *join_keys)),
            join_keys,
        )
        .filter("place <= last_place")
        .select("user_id", "content_id", "position")
        .union(interactions.selectExpr("user_id", "content_id", "0L"))
        .repartition(n_partitions, "user_id", "content_id")
        .groupBy("user_id", "content_id")
        .agg(F.min("position").alias("position"))
        .filter("position > 0")
    )
    rank = row_number().over(Window.partitionBy("user_id").orderBy("position"))
    return (
        candidates.withColumn("item_rank", rank)
        .filter(col("item_rank") <= count)
        .select(RECOMMENDATIONS.columns)
    )


def _rank_bucket_expr(rank_col: str) -> str:
    return f"length(bin({rank_col}))"


def _allocate_shards(
    interactions: DataFrame, key: str, name: str, shard_pairs: int
) -> DataFrame:
    """Return one row per shard, with its key's `pairs` and `shards` counts and a sequential 32-bit id in `name`."""
    sizes = interactions.groupBy(key).agg(
        F.count("*").alias("pairs"), ceil(F.count("*") / shard_pairs).alias("shards")
    )
    return number_rows(
        sizes.selectExpr("*", "explode(sequence(0, shards - 1)) AS shard"),
        [key, "shard"],
        name,
    )


def build_sharded_ratings(
    interactions: DataFrame, shard_pairs: int
) -> tuple[DataFrame, DataFrame]:
    """Return one rating per interaction, keyed by `user` and `item` shard ids, and the user shard mapping."""
    user_shards, item_shards = run_concurrently(
        interactions.sparkSession,
        lambda: _allocate_shards(interactions, "user_id", "user", shard_pairs),
        lambda: _allocate_shards(interactions, "content_id", "item", shard_pairs),
    )
    for shards, key, name in (
        (user_shards, "user_id", "user"),
        (item_shards, "content_id", "item"),
    ):
        shard_expr = (
            f"{name} + pmod(hash(user_id, content_id, '{name}'), shards) AS {name}"
        )
        interactions = interactions.join(shards.filter("shard = 0"), key).selectExpr(
            *interactions.columns, shard_expr
        )
    return interactions.selectExpr("user", "item", "1F AS rating"), user_shards


def _cluster_listeners(
    interactions: DataFrame, groups: int, shard_pairs: int, seed: int
) -> DataFrame:
    """Return each listener's `taste` cluster and `items_heard` count."""
    ratings, user_shards = build_sharded_ratings(interactions, shard_pairs)
    # Each task keeps a buffer for every pair of blocks, so the block count scales with parallelism but is capped.
    n_blocks = min(
        interactions.sparkSession.sparkContext.defaultParallelism, _MAX_BLOCKS
    )
    als = ALS(
        rank=_NUM_LATENT_FACTORS,
        implicitPrefs=True,
        alpha=10.0,
        regParam=0.1,
        maxIter=5,
        seed=seed,
    )
    model = als.setNumBlocks(n_blocks).fit(materialize(ratings, "ratings"))
    vectors = (
        user_shards.join(model.userFactors.toDF("user", "factors"), "user")
        .groupBy("user_id", col("pairs").alias("items_heard"))
        .agg(Summarizer.sum(array_to_vector("factors")).alias("factors"))
    )
    unit_vectors = materialize(
        Normalizer(inputCol="factors", outputCol="features").transform(vectors),
        "directions",
    )
    clustered = _fit_kmeans(unit_vectors, groups, seed).transform(unit_vectors)
    return materialize(clustered.select("user_id", "items_heard", "taste"), "tastes")


def _fit_kmeans(vectors: DataFrame, groups: int, seed: int) -> KMeansModel:
    """Fit k-means on the distinct vectors plus the origin, as Spark needs at least two centroids, all distinct."""
    origin = vectors.sparkSession.range(1).select(
        array_to_vector(array_repeat(lit(0.0), _NUM_LATENT_FACTORS))
    )
    with cached(
        vectors.select("features").union(origin).groupBy("features").count()
    ) as points:
        kmeans = KMeans(
            initMode="random", weightCol="count", maxIter=10, tol=0.02, seed=seed
        )
        return (
            kmeans.setK(min(groups, points.count()))
            .setPredictionCol("taste")
            .fit(points)
        )


def _build_item_rankings(interactions: DataFrame, listeners: DataFrame) -> DataFrame:
    """Rank items per cluster, then globally. `place` is the rank within a ranking; `position` runs across all."""
    by_cluster = (
        interactions.join(listeners, "user_id")
        .groupBy("taste", "content_id")
        .agg(F.count("*").alias("fans"))
    )
    overall = interactions.groupBy("content_id").agg(F.count("*").alias("all_fans"))
    popularity = by_cluster.join(overall, "content_id").unionByName(
        overall.selectExpr("*", f"{_GLOBAL_CLUSTER_ID} AS taste", "all_fans AS fans")
    )
    sort_keys = popularity.selectExpr(
        "taste", "-fans AS by_fans", "-all_fans AS by_all_fans", "content_id"
    )
    ranked = number_rows(sort_keys, sort_keys.columns, "position")
    cluster_offsets = ranked.groupBy("taste").agg(F.min("position").alias("top"))
    return ranked.join(cluster_offsets, "taste").selectExpr(
        "taste",
        "content_id",
        "position",
        "position - top + 1 AS place",
        f"{_rank_bucket_expr('place')} AS section",
    )
