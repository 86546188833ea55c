"""One-dimensional k-means (Lloyd's algorithm) with rank-spread seeding.

Points are a DataFrame column of doubles.  The iteration loop runs on the
driver, but every iteration is a single distributed aggregate that returns at
most ``k`` rows (sum, weight and squared error per cluster); centroids go back
into the plan as literals, so the plan does not grow with the iterations.

Points are first collapsed to ``(value, w)`` - one row per distinct value with
its multiplicity - and that table is persisted for the iterations (a lost
executor recomputes its part deterministically from the scan).  Follower counts have
few distinct values, so each iteration then touches a tiny table however many
users there are; the result is the same as iterating over the raw points.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiver.operators.ranking import with_positions

MAX_ITERATIONS = 10
EPSILON = 10.0

KMEANS_SCHEMA = "iteration int, cluster int, centroid double, size bigint, sse double"
RUNS_SCHEMA = "run_id string, iteration int, cluster int, centroid double, size bigint, sse double"


def weighted_points(points: DataFrame, value: str = "value") -> DataFrame:
    """``(value, w)``: each distinct point value with how often it occurs."""
    return points.groupBy(F.col(value).cast("double").alias("value")).agg(F.count(F.lit(1)).alias("w"))


def seed_stride(n: int, k: int, mode: str = "spread", stride: int = 25) -> int:
    """Rank distance between seeds: ``max(1, n div (k-1) - 1)`` when spreading,
    ``stride`` otherwise."""
    if mode == "spread":
        return max(1, n // (k - 1) - 1) if k > 1 else 1
    return stride


def seed_centroids(
    values: DataFrame, k: int = 4, mode: str = "spread", stride: int = 25, value: str = "value"
) -> DataFrame:
    """Seeds at 0-based ranks ``0, s, 2s, ...`` of the sorted distinct values,
    at most ``k`` of them: ``(cluster, centroid)``.

    Ranks come from exact distributed positions, never from one task; fewer than
    ``k`` seeds appear when values run out.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    distinct = values.select(F.col(value).cast("double").alias("centroid")).distinct()
    n = distinct.count()
    if n == 0:
        raise ValueError("no values to seed from")
    s = seed_stride(n, k, mode, stride)
    ranks = [t * s for t in range(k) if t * s < n]
    positioned = with_positions(distinct, [F.col("centroid").asc()])
    picked = positioned.filter(F.col("position").isin([r + 1 for r in ranks]))
    cluster = F.array_position(F.array(*[F.lit(r + 1) for r in ranks]), F.col("position")) - 1
    return picked.select(cluster.cast("int").alias("cluster"), "centroid")


def spread_seeds(values: DataFrame, ks: Iterable[int], value: str = "value") -> dict[int, list[float]]:
    """The seeds of :func:`seed_centroids` in mode ``spread`` for several ``k``, from one sort of the values."""
    distinct = values.select(F.col(value).cast("double").alias("centroid")).distinct()
    positioned = with_positions(distinct, [F.col("centroid").asc()])
    n = positioned.count()
    if n == 0:
        raise ValueError("no values to seed from")
    places = {k: [1 + t * seed_stride(n, k) for t in range(k) if t * seed_stride(n, k) < n] for k in ks}
    wanted = sorted({place for chosen in places.values() for place in chosen})
    found = {r["position"]: r["centroid"] for r in positioned.where(F.col("position").isin(wanted)).collect()}
    return {k: [found[place] for place in chosen] for k, chosen in places.items()}


def collect_centroids(centroids: DataFrame, column: str = "centroid") -> list[float]:
    """Distinct centroid values, ascending (a handful of rows)."""
    rows = centroids.select(F.col(column).cast("double").alias("c")).distinct().orderBy("c").collect()
    return [r["c"] for r in rows]


def saved_centroids(saved: DataFrame, run_id: str) -> list[float]:
    """The distinct centroids one run saved for its highest iteration, ascending."""
    run = saved.filter(F.col("run_id") == run_id)
    last = run.agg(F.max("iteration").alias("last"))
    at_last = run.join(last, run["iteration"] == last["last"], "left_semi")
    return collect_centroids(at_last)


def nearest(value: Column, centroids: Sequence[float]) -> Column:
    """Struct ``(distance, cluster, centroid)`` of the nearest centroid.

    ``centroids`` must be sorted ascending; ``least`` over structs compares the
    distance first and the cluster index second, so a tie goes to the lower
    centroid.  A plain expression, so it stays inside generated code.
    """
    cands = [
        F.struct(F.abs(value - F.lit(c)).alias("distance"), F.lit(i).alias("cluster"), F.lit(c).alias("centroid"))
        for i, c in enumerate(centroids)
    ]
    return cands[0] if len(cands) == 1 else F.least(*cands)


def assign_clusters(points: DataFrame, centroids: Sequence[float], value: str = "value") -> DataFrame:
    """``points`` plus ``cluster``, ``centroid`` and ``distance`` to the nearest
    centroid; no shuffle."""
    cents = sorted(set(float(c) for c in centroids))
    best = nearest(F.col(value), cents)
    return points.withColumn("_best", best).select(
        *points.columns,
        F.col("_best.cluster").cast("int").alias("cluster"),
        F.col("_best.centroid").alias("centroid"),
        F.col("_best.distance").alias("distance"),
    )


def _step_stats(wpoints: DataFrame, runs: dict[str, list[float]]) -> dict[tuple[str, int], tuple[float, int, float]]:
    """One Lloyd step for several runs at once.

    Each point meets every active run's centroid list (a literal with one
    entry per run), picks its nearest centroid with a higher-order function,
    and one aggregate returns ``(sum of values, size, squared error)`` per run
    and cluster.  A single run skips the per-run copy and uses the generated
    ``least`` expression of :func:`nearest`.
    """
    if len(runs) == 1:
        (run, cents), = runs.items()
        best = nearest(F.col("value"), cents)
        stats = (
            wpoints.select("value", "w", best.alias("_b"))
            .groupBy(F.col("_b.cluster").alias("cluster"))
            .agg(
                F.sum(F.col("w") * F.col("value")).alias("total"),
                F.sum("w").alias("size"),
                F.sum(F.col("w") * F.col("_b.distance") * F.col("_b.distance")).alias("sse"),
            )
        )
        return {(run, r["cluster"]): (r["total"], r["size"], r["sse"]) for r in stats.collect()}
    spec = F.array(
        *[
            F.struct(F.lit(run).alias("run"), F.array(*[F.lit(float(c)) for c in cents]).alias("cents"))
            for run, cents in runs.items()
        ]
    )
    per_run = wpoints.select("value", "w", F.explode(spec).alias("_run"))
    best = F.array_min(
        F.transform(
            F.col("_run.cents"),
            lambda c, i: F.struct(F.abs(F.col("value") - c).alias("d"), i.alias("cluster")),
        )
    )
    assigned = per_run.select(F.col("_run.run").alias("run"), "value", "w", best.alias("_b"))
    stats = assigned.groupBy("run", F.col("_b.cluster").alias("cluster")).agg(
        F.sum(F.col("w") * F.col("value")).alias("total"),
        F.sum("w").alias("size"),
        F.sum(F.col("w") * F.col("_b.d") * F.col("_b.d")).alias("sse"),
    )
    return {(r["run"], r["cluster"]): (r["total"], r["size"], r["sse"]) for r in stats.collect()}


def lloyd_runs(
    wpoints: DataFrame,
    starts: dict[str, tuple[int, Iterable[float]]],
    last_iteration: int = MAX_ITERATIONS - 1,
    epsilon: float = EPSILON,
    save: Callable[[list[tuple]], None] | None = None,
    errors: dict[str, float] | None = None,
) -> list[tuple]:
    """Iterate several independent runs over the same weighted points.

    ``starts`` maps a run id to ``(first iteration, current centroids)``.  At
    iteration ``t`` a run's clusters are its distinct current values, ascending;
    the new centroid of a cluster is the mean of its points, or its old value
    when it has none.  A run stops after iteration ``t`` when
    ``|sse_t - sse_(t-1)| < epsilon`` (``sse`` before its first iteration is 0)
    or when ``t`` reaches ``last_iteration``.  Returns rows
    ``(run, iteration, cluster, centroid, size, sse)``; ``save`` gets those of each
    step before the next one starts.  ``errors`` holds the SSE before the first iteration of
    runs that continue where they stopped.
    """
    active = {
        run: (first, sorted(set(float(c) for c in cents)), (errors or {}).get(run, 0.0))
        for run, (first, cents) in starts.items()
        if first <= last_iteration
    }
    out: list[tuple] = []
    while active:
        stats = _step_stats(wpoints, {run: cents for run, (_, cents, _) in active.items()})
        following, done = {}, len(out)
        for run, (t, cents, previous) in active.items():
            per_cluster = [stats.get((run, idx), (0.0, 0, 0.0)) for idx in range(len(cents))]
            sse = float(sum(err for _, _, err in per_cluster))
            updated = [total / size if size else c for c, (total, size, _) in zip(cents, per_cluster)]
            out.extend(
                (run, t, idx, float(c), int(size), sse)
                for idx, (c, (_, size, _)) in enumerate(zip(updated, per_cluster))
            )
            if abs(sse - previous) >= epsilon and t < last_iteration:
                following[run] = (t + 1, sorted(set(updated)), sse)
        if save:
            save(out[done:])
        active = following
    return out


def kmeans(
    points: DataFrame,
    seeds: Iterable[float] | Callable[[DataFrame], Iterable[float]],
    value: str = "value",
    max_iter: int = MAX_ITERATIONS,
    epsilon: float = EPSILON,
    save: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Lloyd's algorithm from ``seeds`` over all points; one row per iteration
    and cluster: ``iteration, cluster, centroid (new), size, sse``.  ``seeds`` may be a
    function that picks them from the distinct points (column ``value``), so the points
    are read once for both.  ``save`` gets the rows of each iteration before the next one
    starts."""

    def table(rows: list[tuple]) -> DataFrame:
        return points.sparkSession.createDataFrame([r[1:] for r in rows], KMEANS_SCHEMA)

    wpoints = weighted_points(points, value).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        chosen = seeds(wpoints) if callable(seeds) else seeds
        rows = lloyd_runs(wpoints, {"": (0, list(chosen))}, max_iter - 1, epsilon, save and (lambda step: save(table(step))))
    finally:
        wpoints.unpersist()
    return table(rows)


def resume_runs(
    points: DataFrame,
    saved: DataFrame,
    value: str = "value",
    max_iter: int = MAX_ITERATIONS,
    epsilon: float = EPSILON,
    save: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Continue every saved run from the centroids of its highest iteration.

    ``saved`` has ``run_id, iteration, centroid``; a run whose last iteration
    is ``L`` resumes at ``L + 1``, comparing its first SSE with 0, and all runs
    share one aggregate per iteration.  ``save`` gets the rows of each step before the
    next one starts.
    """

    def table(rows: list[tuple]) -> DataFrame:
        return points.sparkSession.createDataFrame(rows, RUNS_SCHEMA)

    last = saved.groupBy("run_id").agg(F.max("iteration").alias("last"))
    at_last = saved.join(last, (saved["run_id"] == last["run_id"]) & (saved["iteration"] == last["last"]), "left_semi")
    grouped = at_last.groupBy("run_id").agg(F.max("iteration").alias("it"), F.collect_set("centroid").alias("cents"))
    starts = {r["run_id"]: (r["it"] + 1, r["cents"]) for r in grouped.collect()}
    wpoints = weighted_points(points, value).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = lloyd_runs(wpoints, starts, max_iter - 1, epsilon, save and (lambda step: save(table(step))))
    finally:
        wpoints.unpersist()
    return table(rows)


def update_step(points: DataFrame, centroids: Sequence[float], value: str = "value") -> DataFrame:
    """One update: ``cluster, centroid (mean or old value), size``."""
    cents = sorted(set(float(c) for c in centroids))
    best = nearest(F.col(value), cents)
    stats = points.select(best.alias("_b"), F.col(value).alias("value")).groupBy(F.col("_b.cluster").alias("cluster")).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("size")
    )
    spark = points.sparkSession
    base = spark.createDataFrame(list(enumerate(cents)), "cluster int, old double")
    # One row per centroid (k rows): a bounded broadcast.
    return (
        F.broadcast(base)
        .join(stats, "cluster", "left")
        .select(
            "cluster",
            F.when(F.col("size") > 0, F.col("total") / F.col("size")).otherwise(F.col("old")).alias("centroid"),
            F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size"),
        )
    )


def clustering_sse(points: DataFrame, centroids: Sequence[float], value: str = "value") -> DataFrame:
    """Sum of squared distances to the nearest centroid, before any update."""
    best = nearest(F.col(value), sorted(set(float(c) for c in centroids)))
    return points.select(best.alias("_b")).agg(
        F.coalesce(F.sum(F.col("_b.distance") * F.col("_b.distance")), F.lit(0.0)).alias("sse")
    )


def label_points(points: DataFrame, centroids: Sequence[float], value: str = "value") -> DataFrame:
    """``points`` plus ``cluster`` and ``centroid`` of the nearest centroid."""
    return assign_clusters(points, centroids, value).drop("distance")
