"""Which captures resemble each other: each one's nearest neighbours, and kinds of workload."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, xxhash64

from spanlens.functions.cycles import HAS_NON_NEGATIVE_DURATION
from spanlens.functions.sql import columns
from spanlens.models.features import FeatureSpace, normalise_weights, template_weights
from spanlens.operators.joins import lookup_join
from spanlens.operators.neighbours import CELL_SIZE, nearest_neighbours
from spanlens.operators.ordered import top_per_group
from spanlens.schemas import CAPTURE_KEYS
from spanlens.workspace import materialise

CLUSTERING_ATTEMPTS = 10

# K-means gives each task this many captures, or more once there are so many tasks.
CAPTURES_PER_TASK = 250
MAX_CLUSTERING_TASKS = 4_096


def similar_captures(
    zones: DataFrame,
    texts: DataFrame,
    limit: int = 5,
    seed: int = 0,
    cell_size: int = CELL_SIZE,
    least_recall: float = 0.95,
) -> DataFrame:
    """For each capture, the ``limit`` others whose cycles per template are most alike, as baselines for it.

    Every template counts, however rare, and ``similarity`` is the true cosine of the pair. ``cell_size`` captures are
    searched at a time, until a sample shows that the share ``least_recall`` of the true neighbours has been found.
    Asking for all of them makes the search exact, at a cost that can grow with the square of the fleet.
    """
    weights = materialise(
        template_weights(zones.filter(HAS_NON_NEGATIVE_DURATION), texts, "total_tsc")
    )
    units = normalise_weights(weights, "sqrt(sum(weight * weight))")
    points = (
        FeatureSpace.of(weights)
        .vectors(units, CAPTURE_KEYS)
        .withColumnRenamed("capture_id", "id")
    )
    found = nearest_neighbours(
        materialise(points), limit, seed, cell_size, least_recall
    )
    candidates = found.toDF("capture_id", "neighbour_id")
    theirs = units.selectExpr(
        "capture_id AS neighbour_id", "template", "weight AS their_weight"
    )
    cosines = (
        candidates.join(units, "capture_id")
        .join(theirs, ["neighbour_id", "template"], "left")
        .groupBy("capture_id", "neighbour_id")
        .agg(*columns(similarity="least(coalesce(sum(weight * their_weight), 0), 1)"))
    )
    nearest = top_per_group(
        cosines, CAPTURE_KEYS, [desc("similarity"), "neighbour_id"], limit
    )
    return nearest.select("capture_id", "position", "neighbour_id", "similarity")


def capture_clusters(
    zones: DataFrame, texts: DataFrame, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Group captures by k-means on each template's share of their zones, with each one's distance to its centre."""
    weights = materialise(template_weights(zones, texts, "n_zones"))
    shares = normalise_weights(weights, "sum(weight)")
    axes = FeatureSpace.of(weights)
    members = _run_k_means(
        axes.as_features(axes.vectors(shares, CAPTURE_KEYS)), n_clusters, seed
    )

    placed = lookup_join(shares, members, CAPTURE_KEYS)
    totals = placed.groupBy("cluster", "template").agg(*columns(total="sum(weight)"))
    counted = lookup_join(totals, members.groupBy("cluster").count(), ["cluster"])
    centres = materialise(
        counted.selectExpr("cluster", "template", "total / count AS centre")
    )
    lengths = centres.groupBy("cluster").agg(
        *columns(centre_squared="sum(centre * centre)")
    )
    excesses = (
        lookup_join(placed, centres, ["cluster", "template"])
        .groupBy("capture_id", "cluster")
        .agg(*columns(excess="sum(weight * (weight - 2 * centre))"))
    )
    distance = columns(distance="sqrt(greatest(centre_squared + excess, 0))")
    return lookup_join(excesses, lengths, ["cluster"]).select(
        "capture_id", "cluster", *distance
    )


def _run_k_means(vectors: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Each capture's ``cluster``. None is left empty unless there are too few distinct vectors to fill it."""
    k = vectors.select(xxhash64("features")).distinct().limit(n_clusters).count()
    if k < 2:
        return vectors.select("capture_id", *columns(cluster="0"))
    # A fixed layout makes the seeded draws, and so the result, the same in every run and on every cluster.
    n_tasks = min(1 + vectors.count() // CAPTURES_PER_TASK, MAX_CLUSTERING_TASKS)
    points = vectors.repartition(n_tasks, "capture_id").sortWithinPartitions(
        "capture_id"
    )
    for attempt in range(CLUSTERING_ATTEMPTS):
        k_means = KMeans(
            k=k, seed=seed + attempt, initSteps=2 + attempt * k, maxIter=200, tol=1e-6
        )
        model = k_means.setPredictionCol("cluster").fit(points)
        members = materialise(model.transform(points).drop("features"))
        if members.select("cluster").distinct().count() == k:
            return members
    raise RuntimeError(
        f"k-means left a cluster empty in each of {CLUSTERING_ATTEMPTS} attempts"
    )
