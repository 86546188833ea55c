"""K-means jobs that stop midway and continue in their own folder."""

import pytest

from quiver.operators import clustering
from quiver.plans import kmeans


@pytest.fixture
def points(spark, tmp_path):
    values = [*range(1, 60, 2), *range(200, 300, 7), *range(900, 2000, 90), "n/a", ""] * 2
    rows = [(i, "points/a", i, str(v)) for i, v in enumerate(values)]
    path = f"{tmp_path}/points.parquet"
    spark.createDataFrame(rows, "line_id long, file string, line_no int, line string").write.parquet(path)
    return path


@pytest.mark.parametrize("steps", [1, 3])
def test_a_stopped_choice_of_k_continues(spark, points, tmp_path, monkeypatch, steps):
    whole = sorted(map(tuple, kmeans.choose_k_job(spark, points, f"{tmp_path}/whole", range(2, 6)).collect()))
    step, left = clustering._step_stats, [steps]

    def stopping(*args):
        if not left[0]:
            raise InterruptedError
        left[0] -= 1
        return step(*args)

    with monkeypatch.context() as patch:
        patch.setattr(clustering, "_step_stats", stopping)
        with pytest.raises(InterruptedError):
            kmeans.choose_k_job(spark, points, f"{tmp_path}/stopped", range(2, 6)).collect()
    resumed = sorted(map(tuple, kmeans.choose_k_job(spark, points, f"{tmp_path}/stopped", range(2, 6)).collect()))
    assert resumed == whole
    assert [row[0] for row in whole] == [2, 3, 4, 5]
    for k, iterations, clusters, sse in whole:  # as each run gives on its own
        last = kmeans.kmeans_text_job(spark, points, f"{tmp_path}/single", k=k).orderBy("iteration").collect()[-1]
        assert (last.iteration + 1, last.sse) == (iterations, pytest.approx(sse))


def test_a_restart_in_its_own_folder_keeps_saved_iterations(spark, points, tmp_path):
    output = f"{tmp_path}/runs"
    saved = spark.createDataFrame([("r", t, float(c)) for t in range(3) for c in (1 + t, 300, 900)], "run_id string, iteration int, centroid double")
    saved.selectExpr("run_id", "iteration", "string(centroid) as value").write.partitionBy("run_id", "iteration").text(f"{output}/centroids")
    resumed = kmeans.restart_job(spark, points, saved, output).collect()
    kept = spark.read.schema("value string, run_id string, iteration int").text(f"{output}/centroids").collect()
    assert {r.iteration for r in kept} == {0, 1, 2} | {r.iteration for r in resumed}
    assert min(r.iteration for r in resumed) == 3
