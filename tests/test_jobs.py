"""Batch jobs: what they write, quarantines and reruns."""

import glob
import os

import duckdb
import pytest

from quiver.operators import clustering
from quiver.plans import jobs, kmeans
from quiver.sources import load_lines


def read_text(folder):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path) as fh:
            out += fh.read().splitlines()
    return out


def test_follower_count_job_writes_pairs_and_quarantine(spark, sf001, tmp_path):
    out = str(tmp_path / "counts")
    result = jobs.count_followers_job(spark, f"{sf001}/follow_lines.parquet", out)
    lines = read_text(out)
    assert len(lines) == result.count()
    assert all(len(line.split(",")) == 2 for line in lines)
    parsed_total = load_lines(spark, f"{sf001}/follow_lines.parquet").count()
    quarantined = spark.read.parquet(out + "-quarantine").count()
    valid = result.agg({"followers": "sum"}).first()[0]
    assert valid + quarantined == parsed_total


def test_sort_job_writes_one_ordered_file(spark, sf001, tmp_path):
    out = str(tmp_path / "sorted")
    result = jobs.sort_counts_job(spark, f"{sf001}/count_lines.parquet", out)
    files = glob.glob(os.path.join(out, "part-*"))
    assert len(files) == 1
    values = [int(x) for x in read_text(out)]
    assert values == sorted(values, reverse=True)
    assert len(values) == result.count()


def test_statistics_chain_writes_every_stage(spark, sf001, tmp_path):
    out = str(tmp_path / "chain")
    hist = jobs.statistics_chain_job(spark, f"{sf001}/follow_lines.parquet", out)
    for stage in ("counts", "sorted", "frequency", "histogram", "quarantine"):
        assert os.path.isdir(os.path.join(out, stage))
    counts = spark.read.schema("u long, n long").csv(os.path.join(out, "counts"))
    assert hist.agg({"users": "sum"}).first()[0] == counts.count()


def test_matrix_job_partials_and_output(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    partials, out = str(tmp_path / "partials"), str(tmp_path / "out")
    cells = jobs.matrix_square_job(spark, f"{folder}/matrix_lines.parquet", partials, out, "outer", 115_000, "\t")
    lines = read_text(out)
    assert len(lines) == cells.count() and all("\t" in line and ":" in line for line in lines)
    # the partial products summed per cell give the written cells
    con = duckdb.connect()
    con.execute(f"CREATE VIEW matrix_lines AS SELECT * FROM '{folder}/matrix_lines.parquet'")
    expected = con.execute(
        "WITH " + jobs._ENTRY_CTE + ", a AS (SELECT * FROM e WHERE i <= 115000 AND j <= 115000) "
        "SELECT x.i, y.j, CAST(sum(x.v * y.v) AS BIGINT) FROM a x JOIN a y ON x.j = y.i GROUP BY 1, 2"
    ).fetchall()
    assert sorted(tuple(r) for r in cells.collect()) == sorted(expected)


def test_grid_and_outer_jobs_agree_without_cap(spark, sf001, tmp_path):
    lines_path = f"{sf001}/matrix_lines.parquet"
    a = jobs.matrix_square_job(spark, lines_path, str(tmp_path / "p1"), str(tmp_path / "o1"), "outer")
    b = jobs.matrix_square_job(spark, lines_path, str(tmp_path / "p2"), str(tmp_path / "o2"), "grid")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_edge_text_load_rerun_replaces(spark, sf001, tmp_path):
    table, quarantine = str(tmp_path / "edges"), str(tmp_path / "quarantine")
    first = jobs.load_edge_text(spark, f"{sf001}/follow_lines.parquet", table, quarantine).count()
    second = jobs.load_edge_text(spark, f"{sf001}/follow_lines.parquet", table, quarantine)
    assert second.count() == first
    assert second.select("line_id").distinct().count() == first


def test_kmeans_job_writes_iterations(spark, sf001, tmp_path):
    out = str(tmp_path / "km")
    result = kmeans.kmeans_text_job(spark, f"{sf001}/value_lines.parquet", out)
    iterations = sorted({r.iteration for r in result.collect()})
    assert os.path.isdir(os.path.join(out, "seeds"))
    for t in iterations:
        folder = os.path.join(out, "centroids", f"iteration={t}")
        assert len(read_text(folder)) == result.filter(f"iteration = {t}").count()


def test_edge_text_load_leaves_no_row_of_an_earlier_version_of_a_file(spark, tmp_path):
    table, rejected = str(tmp_path / "edges"), str(tmp_path / "rejected")

    def load(name, *texts):
        path = str(tmp_path / f"{name}.parquet")
        rows = [(n, "2024-01-01", n, text) for n, text in enumerate(texts)]
        spark.createDataFrame(rows, "line_id long, file string, line_no int, line string").write.parquet(path)
        loaded = jobs.load_edge_text(spark, path, table, rejected)
        assert dict(loaded.dtypes)["file"] == "string"
        bad = spark.read.parquet(rejected).where("reason is not null")
        return sorted(r.line_id for r in loaded.collect()), sorted(r.line_id for r in bad.collect())

    assert load("first", "1,2", "3,4") == ([0, 1], [])
    assert load("second", "a,b", "3") == ([], [0, 1])
    assert load("third", "1,2", "x,y") == ([0], [1])


def test_jobs_read_folders_of_text(spark, tmp_path):
    source = tmp_path / "lines"
    source.mkdir()
    (source / "a.txt").write_text("1,2\n3,2\nonly\n")
    (source / "b.txt").write_text("2,7\n,,\n")
    runs = []
    for name in ("first", "second"):
        counts = jobs.count_followers_job(spark, str(source), str(tmp_path / name))
        assert sorted(map(tuple, counts.collect())) == [(2, 2), (7, 1)]
        runs.append(sorted(map(tuple, spark.read.parquet(f"{tmp_path / name}-quarantine").collect())))
    assert runs[0] == runs[1] and {r[3] for r in runs[0]} == {"only", ",,"}


def test_head_and_histogram_of_written_frequencies(spark, tmp_path):
    path = str(tmp_path / "frequencies.parquet")
    texts = ["1,5", "10 4", "11,3", "10,2", "bad,1"]
    rows = [(n, "grouped/part", n, text) for n, text in enumerate(texts)]
    spark.createDataFrame(rows, "line_id long, file string, line_no int, line string").write.parquet(path)
    head = jobs.distribution_head_job(spark, path, str(tmp_path / "bad"), str(tmp_path / "head"))
    assert sorted(map(tuple, head.collect())) == [(1, 5), (10, 2), (10, 4)]
    histogram = jobs.histogram_job(spark, path, str(tmp_path / "worse"))
    assert histogram.agg({"users": "sum"}).first()[0] == 14


def test_stopped_kmeans_job_resumes_from_its_own_files(spark, tmp_path, monkeypatch):
    path, out = str(tmp_path / "values.parquet"), str(tmp_path / "run")
    rows = [(n, "values/part", n, str(n * n)) for n in range(60)]
    spark.createDataFrame(rows, "line_id long, file string, line_no int, line string").write.parquet(path)
    whole = {(r.iteration, r.centroid) for r in kmeans.kmeans_text_job(spark, path, str(tmp_path / "whole")).collect()}

    steps, step = [], clustering._step_stats

    def stopping(*args):
        if len(steps) == 2:
            raise RuntimeError("stopped")
        steps.append(1)
        return step(*args)

    monkeypatch.setattr(clustering, "_step_stats", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        kmeans.kmeans_text_job(spark, path, out)
    monkeypatch.undo()
    saved = spark.read.schema("centroid double, iteration int").csv(f"{out}/centroids")
    assert {(r.iteration, r.centroid) for r in saved.collect()} == {x for x in whole if x[0] < 2}
    saved = saved.selectExpr("'a' AS run_id", "iteration", "centroid")
    resumed = kmeans.restart_job(spark, path, saved, str(tmp_path / "resumed"))
    assert {(r.iteration, r.centroid) for r in resumed.collect()} == {x for x in whole if x[0] >= 2}
