"""Streams stopped and restarted over files that arrive in several parts."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from quiver.operators import degrees
from quiver.plans import streams
from quiver.sources import load_follows, parse_edges, valid_rows
from quiver.streaming import daily_accounts, mutual_follows
from quiver.streaming.changes import write_changes
from quiver.streaming.follower_counts import current_counts, current_histogram, start_follower_count_stream
from quiver.streaming.ingest import ingested_edges, start_edge_ingest


def split_by_arrival(df, column, folder, parts):
    """Write ``df`` as ``parts`` folders of files ordered by ``column``."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(column)))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/part{p}"
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_counts_and_histogram_survive_restart(spark, sf001, tmp_path):
    follows = load_follows(spark, sf001)
    staging = str(tmp_path / "staging")
    parts = split_by_arrival(follows, "ingested_at", staging, 3)
    source = str(tmp_path / "source")
    results, ckpt, hist = str(tmp_path / "results"), str(tmp_path / "ckpt"), str(tmp_path / "hist")
    # first run sees two parts, the second run the third one as well
    for p in parts[:2]:
        spark.read.parquet(p).write.mode("append").parquet(source)
    start_follower_count_stream(spark, source, results, ckpt, hist, max_files_per_trigger=1).awaitTermination()
    spark.read.parquet(parts[2]).write.mode("append").parquet(source)
    start_follower_count_stream(spark, source, results, ckpt, hist, max_files_per_trigger=1).awaitTermination()
    expected = sorted(map(tuple, degrees.follower_count(follows.select("followed_id")).collect()))
    assert sorted(map(tuple, current_counts(spark, results).collect())) == expected
    expected_hist = sorted(map(tuple, degrees.degree_histogram(degrees.follower_count(follows)).collect()))
    assert sorted(map(tuple, current_histogram(spark, hist).collect())) == expected_hist


def test_a_batch_writes_only_the_counts_it_changes(spark, tmp_path):
    source, results, ckpt = (str(tmp_path / name) for name in ("source", "results", "ckpt"))
    for rows in ([(1, 5), (2, 5), (1, 6)], [(3, 5), (3, 7)]):
        spark.createDataFrame(rows, "follower_id long, followed_id long").write.mode("append").parquet(source)
        start_follower_count_stream(spark, source, results, ckpt).awaitTermination()
    written = spark.read.parquet(results).orderBy("batch_id", "followed_id").select("followed_id", "followers", "batch_id")
    first, second = sorted({r.batch_id for r in written.collect()})
    assert list(map(tuple, written.collect())) == [(5, 2, first), (6, 1, first), (5, 3, second), (7, 1, second)]
    write_changes(spark.createDataFrame([(5, 3), (7, 1)], "followed_id long, followers long"), results, second)  # it runs again
    assert sorted(map(tuple, current_counts(spark, results).collect())) == [(5, 3), (6, 1), (7, 1)]


def test_late_and_repeated_rows_correct_past_days(spark, tmp_path):
    source, results, ckpt = (str(tmp_path / name) for name in ("source", "results", "ckpt"))
    at = lambda day, hour: f"2024-03-0{day} {hour:02}:59:59"
    parts = [
        [(f, 5, at(1, 0)) for f in range(3)] + [(f, 4, at(1, 23)) for f in range(3)] + [(1, 4, at(1, 23)), (1, 9, None)],
        [(7, 9, at(2, 0)), (9, 9, at(2, 0))],
        [(3, 5, at(1, 1)), (0, 5, at(1, 2)), (7, 9, at(2, 5))],  # late: one new follower, one known, one known again
    ]
    for rows in parts:
        table = spark.createDataFrame(rows, "follower_id long, followed_id long, at string")
        table.selectExpr("follower_id", "followed_id", "cast(at as timestamp) as followed_at").write.mode("append").parquet(source)
        daily_accounts.start_daily_accounts_stream(spark, source, results, ckpt, most=2).awaitTermination()
        found = [(r.day.day, *r[1:]) for r in daily_accounts.daily_lists(spark, results).orderBy("day", "position").collect()]
        if rows is parts[0]:
            assert found == [(1, 1, 4, 3), (1, 2, 5, 3)]
    assert found == [(1, 1, 5, 4), (1, 2, 4, 3), (2, 1, 9, 2)]


def test_pairs_appear_once_both_follow_and_late_rows_correct_their_times(spark, tmp_path):
    source, results, ckpt = (str(tmp_path / name) for name in ("source", "results", "ckpt"))
    parts = [
        ([(1, 2, 5), (3, 3, 1), (4, 5, None), (5, 4, None), (9, 8, 2)], [(4, 5, None, None)]),
        ([(2, 1, 7), (1, 2, 6), (5, 4, 3)], [(1, 2, 5, 7), (4, 5, None, 3)]),
        ([(1, 2, 4), (9, 8, 1)], [(1, 2, 4, 7), (4, 5, None, 3)]),  # late: an earlier follow
    ]
    for rows, expected in parts:
        table = spark.createDataFrame(rows, "follower_id long, followed_id long, second long")
        table.selectExpr("follower_id", "followed_id", "timestamp_seconds(second) as followed_at").write.mode("append").parquet(source)
        mutual_follows.start_mutual_follows_stream(spark, source, results, ckpt).awaitTermination()
        found = mutual_follows.mutual_follows(spark, results).orderBy("user_id")
        times = [F.unix_timestamp(c) for c in ("user_followed_at", "friend_followed_at")]
        assert list(map(tuple, found.select("user_id", "friend_id", *times).collect())) == expected


def test_an_ingest_without_valid_lines_gives_no_rows(spark, tmp_path):
    columns = "line_id long, file string, line_no int, line string"
    for name, rows in (("none", []), ("bad", [(1, "edges/a", 1, "no edge")])):
        spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/{name}/follow_lines.parquet")
        assert streams.edge_lines_ingest_stream(spark, f"{tmp_path}/{name}").collect() == []


def test_ingest_writes_each_line_once_across_restarts(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/follow_lines.parquet")
    parts = split_by_arrival(lines, "line_id", str(tmp_path / "staging"), 2)
    source = str(tmp_path / "source")
    edges, quarantine, ckpt = str(tmp_path / "edges"), str(tmp_path / "q"), str(tmp_path / "ckpt")
    spark.read.parquet(parts[0]).write.mode("append").parquet(source)
    start_edge_ingest(spark, source, edges, quarantine, ckpt).awaitTermination()
    spark.read.parquet(parts[1]).write.mode("append").parquet(source)
    start_edge_ingest(spark, source, edges, quarantine, ckpt).awaitTermination()
    # a third run with nothing new writes nothing twice
    start_edge_ingest(spark, source, edges, quarantine, ckpt).awaitTermination()
    got = ingested_edges(spark, edges)
    total = got.count() + spark.read.parquet(quarantine).count()
    assert total == lines.count()
    assert got.select("line_id").distinct().count() == got.count()


def test_streams_read_tables_of_several_files(spark, sf001, tmp_path):
    follows = spark.read.parquet(f"{sf001}/follows.parquet").limit(3000).cache()
    follows.repartition(3).write.parquet(f"{tmp_path}/follows.parquet")
    lines = spark.read.parquet(f"{sf001}/follow_lines.parquet").limit(300).cache()
    lines.repartition(3).write.parquet(f"{tmp_path}/follow_lines.parquet")
    counts = {r.followed_id: r["count"] for r in follows.groupBy("followed_id").count().collect()}
    found = streams.follower_count_stream(spark, str(tmp_path)).collect()
    assert len(found) == len(counts) and {r.followed_id: r.followers for r in found} == counts
    users = [sum(low <= n <= high for n in counts.values()) for low, high in ((1, 1), (2, 5), (6, 25), (26, 3000))]
    assert [r.users for r in streams.degree_histogram_stream(spark, str(tmp_path)).orderBy("bucket").collect()] == users
    valid = valid_rows(parse_edges(lines)).collect()
    assert sorted(r.line_id for r in streams.edge_lines_ingest_stream(spark, str(tmp_path)).collect()) == sorted(r.line_id for r in valid)
