"""K-means of follower counts and of raw one-number-per-line points.

Follower-count points are one per followed user (its count, as a double);
raw points are the valid lines of a ``value_lines`` table, repeats counted.
The ``*_job`` functions also write the seeds and each iteration's centroids,
one value per line, each in its own folder, plus a quarantine of the lines
that are not numbers.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from itertools import chain, repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.operators import clustering, degrees, relational
from quiver.sources import load_edges, load_lines, load_table, parse_values, set_aside, valid_rows
from quiver.session import fresh_dir

log = logging.getLogger(__name__)

K = 4
SAVED_RUN = "r-0417"
SEED_SAMPLE = 42


# -- follower-count points ---------------------------------------------------


def follower_points(spark: SparkSession, folder: str) -> DataFrame:
    """``(followed_id, value)``: every followed user's follower count."""
    counts = degrees.follower_count(load_edges(spark, folder))
    return counts.select("followed_id", F.col("followers").cast("double").alias("value"))


def _seeds(points: DataFrame, mode: str, k: int = K) -> list[float]:
    return [r["centroid"] for r in clustering.seed_centroids(points, k, mode).orderBy("cluster").collect()]


def follower_count_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Four seeds spread evenly over the sorted distinct follower counts."""
    return clustering.seed_centroids(follower_points(spark, folder), K, "spread")


def follower_count_seeds_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Up to four seeds 25 ranks apart among the distinct follower counts."""
    return clustering.seed_centroids(follower_points(spark, folder), K, "fixed")


def _saved(spark: SparkSession, folder: str) -> list[float]:
    return clustering.saved_centroids(load_table(spark, folder, "start_centroids"), SAVED_RUN)


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each follower-count point with its nearest saved centroid."""
    return clustering.assign_clusters(follower_points(spark, folder), _saved(spark, folder))


def update_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """One update step from the saved centroids: mean count per cluster."""
    return clustering.update_step(follower_points(spark, folder), _saved(spark, folder))


def clustering_sse(spark: SparkSession, folder: str) -> DataFrame:
    """Squared error of the follower-count points against the saved centroids."""
    return clustering.clustering_sse(follower_points(spark, folder), _saved(spark, folder))


def kmeans_follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """K-means of follower counts from four spread seeds."""
    return clustering.kmeans(follower_points(spark, folder), lambda values: _seeds(values, "spread"))


def kmeans_follower_counts_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """K-means of follower counts from seeds 25 ranks apart."""
    return clustering.kmeans(follower_points(spark, folder), lambda values: _seeds(values, "fixed"))


def kmeans_sampled_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """K-means of follower counts seeded from a keyed 10% sample of users and
    iterated over all of them."""
    points = follower_points(spark, folder)
    sample = relational.keyed_sample(points, "followed_id", 0.10, SEED_SAMPLE)
    return clustering.kmeans(points, _seeds(sample, "spread"))


def kmeans_unseeded_sample(spark: SparkSession, folder: str, percent: float = 10.0) -> DataFrame:
    """K-means of follower counts seeded from a fresh random ``percent`` sample
    of users (a new draw on every run), then iterated over all of them."""
    points = follower_points(spark, folder)
    sample = relational.bernoulli_sample(points, percent / 100.0, seed=None)
    if sample.isEmpty():
        raise ValueError(f"a {percent}% sample of the users is empty; draw again or take a larger one")
    return clustering.kmeans(points, _seeds(sample, "spread"))


# -- raw points --------------------------------------------------------------


def _parsed_values(spark: SparkSession, lines_path: str) -> DataFrame:
    return parse_values(load_lines(spark, lines_path))


def value_points(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, value)`` of every valid line of ``value_lines``."""
    return valid_rows(_parsed_values(spark, f"{folder}/value_lines.parquet"), "value")


def _write_values(df: DataFrame, column: str, path: str) -> None:
    df.select(F.col(column).cast("string").alias("value")).coalesce(1).write.mode("overwrite").text(path)


def seed_job(
    spark: SparkSession,
    lines_path: str,
    output: str,
    percent: float = 100.0,
    k: int = K,
    mode: str = "spread",
) -> DataFrame:
    """Seeds from raw points: quarantine bad lines to ``<output>/quarantine``,
    keep a keyed ``percent`` sample of lines, and write the seeds one per line
    to ``<output>/seeds``."""
    parsed = set_aside(_parsed_values(spark, lines_path), f"{output}/quarantine")
    points = valid_rows(parsed, "value")
    if percent < 100:
        points = relational.keyed_sample(points, "line_id", percent / 100.0, SEED_SAMPLE)
    seeds = _seeds(points, mode, k)
    result = spark.createDataFrame(list(enumerate(seeds)), "cluster int, centroid double")
    _write_values(result, "centroid", f"{output}/seeds")
    return result


def kmeans_text_job(
    spark: SparkSession,
    lines_path: str,
    output: str,
    percent: float = 100.0,
    k: int = K,
    mode: str = "spread",
) -> DataFrame:
    """Cluster raw points: quarantine bad lines, write the seeds, then each
    iteration's centroids to ``<output>/centroids/iteration=<t>``, log each
    SSE, and return every iteration's rows."""
    parsed = set_aside(_parsed_values(spark, lines_path), f"{output}/quarantine")
    points = valid_rows(parsed, "value")

    def written_seeds(values: DataFrame) -> list[float]:
        if percent < 100:
            values = relational.keyed_sample(points, "line_id", percent / 100.0, SEED_SAMPLE)
        seeds = _seeds(values, mode, k)
        _write_values(spark.createDataFrame([(c,) for c in seeds], "centroid double"), "centroid", f"{output}/seeds")
        return seeds

    result = clustering.kmeans(points, written_seeds, save=_iteration_writer(["iteration"], f"{output}/centroids"))
    for t, sse in sorted({(r["iteration"], r["sse"]) for r in result.collect()}):
        log.info("k-means iteration %d: sse %.3f", t, sse)
    return result


def _iteration_writer(keys: list[str], path: str, resumed: bool = False) -> Callable[[DataFrame], None]:
    """What writes an iteration's centroids, one per line, to its own folder
    (``<path>/iteration=<t>``), so a stopped run can resume from the last one.

    The first iteration replaces what an earlier run left under ``path``; a ``resumed`` run
    keeps it and replaces only the iterations that it writes."""
    modes = repeat("dynamic") if resumed else chain(["static"], repeat("dynamic"))

    def write(step: DataFrame) -> None:
        lines = step.select(*keys, F.col("centroid").cast("string").alias("value")).coalesce(1)
        lines.write.mode("overwrite").option("partitionOverwriteMode", next(modes)).partitionBy(*keys).text(path)

    return write


def final_centroids(result: DataFrame) -> list[float]:
    """Distinct centroids produced by the last iteration of a k-means result."""
    last = result.agg(F.max("iteration")).first()[0]
    return clustering.collect_centroids(result.filter(F.col("iteration") == last))


def restart_job(spark: SparkSession, lines_path: str, saved: DataFrame, output: str) -> DataFrame:
    """Resume every saved run from its last iteration's centroids and write each
    resumed iteration's centroids to
    ``<output>/centroids/run_id=<run>/iteration=<t>``, beside those already there."""
    parsed = set_aside(_parsed_values(spark, lines_path), f"{output}/quarantine")
    save = _iteration_writer(["run_id", "iteration"], f"{output}/centroids", resumed=True)
    return clustering.resume_runs(valid_rows(parsed, "value"), saved, save=save)


def choose_k_job(spark: SparkSession, lines_path: str, output: str, ks: Iterable[int] = range(2, 9)) -> DataFrame:
    """Cluster raw points for every ``k`` of ``ks`` and compare the errors: ``k, iterations, clusters, sse``.

    All runs read the points together, one aggregate an iteration.  Each iteration is saved
    to ``<output>/iterations`` before the next one starts.  A job that finds saved
    iterations there continues after them, so a stopped job gives the same rows in the end.
    """
    points = valid_rows(set_aside(_parsed_values(spark, lines_path), f"{output}/quarantine"), "value")
    path, keys = f"{output}/iterations", ["k", "iteration"]
    schema = "cluster int, centroid double, size long, sse double, k int, iteration int"

    def save(rows: list[tuple]) -> None:
        steps = [(cluster, centroid, size, sse, int(k), t) for k, t, cluster, centroid, size, sse in rows]
        writer = spark.createDataFrame(steps, schema).coalesce(1).write.mode("overwrite").partitionBy(*keys)
        writer.option("partitionOverwriteMode", "dynamic").parquet(path)

    save([])  # so that the folder exists
    saved: dict[int, dict[int, list]] = {}
    for r in spark.read.schema(schema).parquet(path).collect():  # a few rows an iteration
        saved.setdefault(r["k"], {}).setdefault(r["iteration"], []).append(r)
    starts, errors = {}, {}
    for k, steps in saved.items():
        last = max(steps)
        sse, before = steps[last][0]["sse"], steps[last - 1][0]["sse"] if last else 0.0
        if k in ks and abs(sse - before) >= clustering.EPSILON and last < clustering.MAX_ITERATIONS - 1:
            starts[str(k)], errors[str(k)] = (last + 1, [r["centroid"] for r in steps[last]]), sse
    weighted = clustering.weighted_points(points).persist()
    try:
        if new := [k for k in ks if k not in saved]:
            starts |= {str(k): (0, seeds) for k, seeds in clustering.spread_seeds(weighted, new).items()}
        clustering.lloyd_runs(weighted, starts, save=save, errors=errors)
    finally:
        weighted.unpersist()
    steps = spark.read.schema(schema).parquet(path).where(F.col("k").isin(list(ks)))
    last = steps.groupBy("k", "iteration").agg(F.count("*").cast("int").alias("clusters"), F.max("sse").alias("sse"))
    newest = F.max_by(F.struct("clusters", "sse"), "iteration")
    return last.groupBy("k").agg((F.max("iteration") + 1).alias("iterations"), newest.alias("last")).select("k", "iterations", "last.*")


def kmeans_choose_k_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The raw points of ``value_lines`` in 2 to 8 clusters."""
    return choose_k_job(spark, f"{folder}/value_lines.parquet", output or fresh_dir(spark, "kmeans-choice"))


def kmeans_seed_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Seeds (percent 100, k 4, spread) of the raw points of ``value_lines``."""
    return seed_job(spark, f"{folder}/value_lines.parquet", output or fresh_dir(spark, "kmeans-seeds"))


def kmeans_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """K-means of the raw points from spread seeds, every iteration kept."""
    return kmeans_text_job(spark, f"{folder}/value_lines.parquet", output or fresh_dir(spark, "kmeans"))


def kmeans_fixed_seed_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """K-means of the raw points from seeds 25 ranks apart."""
    return kmeans_text_job(
        spark, f"{folder}/value_lines.parquet", output or fresh_dir(spark, "kmeans-fixed"), mode="fixed"
    )


def kmeans_restart_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Resume the saved runs of ``start_centroids`` on the raw points."""
    saved = load_table(spark, folder, "start_centroids")
    return restart_job(spark, f"{folder}/value_lines.parquet", saved, output or fresh_dir(spark, "kmeans-restart"))


def kmeans_point_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid raw point labelled with its cluster under the final
    centroids of the spread-seeded run."""
    points = value_points(spark, folder)
    result = clustering.kmeans(points, lambda values: _seeds(values, "spread"))
    return clustering.label_points(points, final_centroids(result)).select("line_id", "value", "cluster", "centroid")
