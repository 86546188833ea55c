"""Line rules of the raw text formats, on small made-up lines."""

import pytest
from pyspark.sql import functions as F

from quiver.functions.parse import finite_double, strict_long
from quiver.sources import (
    parse_count_pairs,
    parse_edges,
    parse_edges_lenient,
    parse_edges_text_ids,
    parse_frequency_pairs,
    parse_matrix_entries,
    parse_product_cells,
    parse_values,
    quarantine,
    valid_rows,
)


def lines(spark, texts):
    return spark.createDataFrame(
        [(i, "f", i + 1, t) for i, t in enumerate(texts)], "line_id long, file string, line_no int, line string"
    )


def statuses(parsed, *cols):
    return [tuple(r) for r in parsed.orderBy("line_id").select("status", *cols).collect()]


def test_strict_edge_rule(spark):
    texts = ["1,2", "1,2,", "1,2,3", "1,,2", "", "1", "a,b", "007,7", " 1,2", "1,2 ", "+5,-6",
             "9223372036854775808,1", "1;2", ",2", ",,", "١,2"]
    got = statuses(parse_edges(lines(spark, texts)), "follower_id", "followed_id")
    assert [g[0] for g in got] == [
        "valid", "valid", "skipped", "skipped", "skipped", "skipped", "invalid", "valid",
        "invalid", "invalid", "valid", "invalid", "skipped", "invalid", "skipped", "invalid",
    ]
    assert [g[1:] for g in got if g[0] == "valid"] == [(1, 2), (1, 2), (7, 7), (5, -6)]


def test_lenient_edge_rule(spark):
    texts = ["1,2", "1,,2", "1,2,3", "", ",,", "1", "a,b", "1,x,3"]
    got = statuses(parse_edges_lenient(lines(spark, texts)), "follower_id", "followed_id")
    assert [g[0] for g in got] == ["valid", "valid", "valid", "skipped", "skipped", "invalid", "invalid", "invalid"]
    assert got[1][1:] == (1, 2) and got[2][1:] == (1, 2)


def test_text_ids_keep_raw_text(spark):
    parsed = parse_edges_text_ids(lines(spark, ["1,007", "1,7", "x, 7 ", "5"]))
    assert [r["followed"] for r in valid_rows(parsed, "followed").orderBy("line_id").collect()] == ["007", "7", " 7 "]
    assert [r["reason"] for r in quarantine(parsed).collect()] == ["invalid"]


def test_count_pairs(spark):
    texts = ["1,3", "2,3,", "3,4,extra", "", "4,", "5\t6", "6,n/a", "7,-1", "8, 9", "9,3.0", "10,0"]
    got = statuses(parse_count_pairs(lines(spark, texts)), "user_id", "followers")
    assert [g[0] for g in got] == [
        "valid", "valid", "valid", "skipped", "invalid", "invalid", "invalid", "valid", "invalid", "invalid", "valid"
    ]
    assert got[7][1:] == (7, -1) and got[10][1:] == (10, 0)


def test_frequency_pairs(spark):
    texts = ["3,2", "3 2", "3  2", "3\t2", "", "3 2 ", " 3 2", "3, 2", "x 2"]
    got = statuses(parse_frequency_pairs(lines(spark, texts)), "followers", "users")
    assert [g[0] for g in got] == ["valid"] * 4 + ["skipped", "valid", "invalid", "invalid", "invalid"]


def test_values(spark):
    texts = ["3", " 3\t", "+7", "-1", "0", "2.5", "1.2e3", "0.0e3", "", "   ", "NaN", "Infinity", "n/a",
             "1,2", "٣", "1e999", "-", "#"]
    got = statuses(parse_values(lines(spark, texts)), "value")
    assert got[:8] == [("valid", 3.0), ("valid", 3.0), ("valid", 7.0), ("valid", -1.0), ("valid", 0.0),
                       ("valid", 2.5), ("valid", 1200.0), ("valid", 0.0)]
    assert [g[0] for g in got[8:]] == ["skipped", "skipped"] + ["invalid"] * 8


def test_matrix_entries(spark):
    texts = ["0 1 2", "0  1\t2", " 0 1 2 ", "0 1", "0 1 x", "0 1 2 9", "", "row col value", "0:1,2"]
    got = statuses(parse_matrix_entries(lines(spark, texts)), "i", "j", "v")
    assert [g[0] for g in got] == ["valid", "valid", "valid", "invalid", "invalid", "valid", "skipped",
                                   "invalid", "invalid"]


def test_product_cells(spark):
    texts = ["0:1,10", "0:1\t10", "0:1 10", "0:1:10", " 0:1,10 ", "0:1", "", "0:1,x", "0:1,10,5"]
    got = statuses(parse_product_cells(lines(spark, texts)), "i", "j", "v")
    assert [g[0] for g in got] == ["valid"] * 5 + ["invalid", "skipped", "invalid", "valid"]
    assert got[0][1:] == (0, 1, 10)


@pytest.mark.parametrize("parser", [parse_edges, parse_edges_lenient, parse_count_pairs, parse_values])
def test_every_line_lands_once(spark, parser):
    texts = ["1,2", "", "x", "1,2,3", "4", " 5 "]
    parsed = parser(lines(spark, texts))
    valid = parsed.filter("status = 'valid'").count()
    assert valid + quarantine(parsed).count() == len(texts)


def test_numbers_end_at_the_very_end(spark):
    rows = [("7",), ("7\r",), ("7\n",), ("1.5",), ("1.5\r",), ("1.5\n",)]
    df = spark.createDataFrame(rows, "t string").select(strict_long(F.col("t")), finite_double(F.col("t")))
    assert [tuple(r) for r in df.collect()] == [(7, 7.0), (None, None), (None, None), (None, 1.5), (None, None), (None, None)]
