"""Follower statistics: in-degree, its distribution, histogram and orderings.

All counts are partial-then-final hash aggregates, so a user followed by a
third of all rows is pre-counted on every map task and never lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiver.functions.dates import utc_day
from quiver.operators.ranking import with_positions

# Upper-inclusive bin bounds of the follower histogram: 1, 2-5, 6-25, 26 and up.
HISTOGRAM_BOUNDS = (1, 5, 25)


def follower_count(edges: DataFrame, key: str = "followed_id", name: str = "followers") -> DataFrame:
    """Rows per ``key``: how many edges point at each followed user.

    Repeated edges and self-follows count; users nobody follows are absent.
    """
    return edges.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def value_frequency(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """How many rows carry each distinct value of ``column``."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def count_frequency(counts: DataFrame, value: str = "followers", name: str = "users") -> DataFrame:
    """The degree distribution: for each follower count, how many users have it."""
    return value_frequency(counts, value, name)


def histogram_labels(bounds: Sequence[int] = HISTOGRAM_BOUNDS) -> list[str]:
    """``['1', '2-5', '6-25', '26-I']`` for the default bounds."""
    labels = [str(bounds[0])]
    labels += [f"{lo + 1}-{hi}" for lo, hi in zip(bounds, bounds[1:])]
    labels.append(f"{bounds[-1] + 1}-I")
    return labels


def histogram_bucket(value: Column, bounds: Sequence[int] = HISTOGRAM_BOUNDS) -> Column:
    """0-based bin of ``value``; the first bin takes everything ``<= bounds[0]``."""
    expr = F.when(value <= bounds[0], F.lit(0))
    for b, hi in enumerate(bounds[1:], start=1):
        expr = expr.when(value <= hi, F.lit(b))
    return expr.otherwise(F.lit(len(bounds)))


def degree_histogram(
    df: DataFrame,
    value: str = "followers",
    weight: str | None = None,
    bounds: Sequence[int] = HISTOGRAM_BOUNDS,
    name: str = "users",
) -> DataFrame:
    """Sum ``weight`` (or count rows) into upper-inclusive bins of ``value``.

    Always one row per bin, empty bins showing 0.  The bins are filled by one
    global conditional aggregate (partial sums on every task, one tiny final
    step) and then unpivoted, so no join and no per-bin shuffle is needed.
    """
    labels = histogram_labels(bounds)
    bucket = histogram_bucket(F.col(value), bounds)
    amount = F.lit(1).cast("bigint") if weight is None else F.col(weight).cast("bigint")
    sums = df.agg(
        *[F.coalesce(F.sum(F.when(bucket == b, amount)), F.lit(0).cast("bigint")).alias(f"_b{b}") for b in range(len(labels))]
    )
    stack_args = ", ".join(f"{b}, '{label}', _b{b}" for b, label in enumerate(labels))
    return sums.selectExpr(f"stack({len(labels)}, {stack_args}) AS (bucket, label, {name})")


def distribution_head(freq: DataFrame, value: str = "followers", max_value: int = 10) -> DataFrame:
    """Frequency rows for values up to ``max_value``: the low end of the curve."""
    return freq.filter(F.col(value) <= max_value)


def sorted_counts(counts: DataFrame, value: str = "followers", key: str = "followed_id") -> DataFrame:
    """Every count with its 1-based place in descending order, ids dropped.

    ``key`` only breaks ties so that a very common count spreads over many range
    partitions; the order among equal counts carries no meaning.
    """
    ranked = with_positions(counts.select(key, value), [F.col(value).desc(), F.col(key).asc()])
    return ranked.select("position", value)


def ranked_counts(counts: DataFrame, value: str = "followers", key: str = "followed_id") -> DataFrame:
    """Users by count descending, then id ascending, with distinct positions."""
    ranked = with_positions(counts.select(key, value), [F.col(value).desc(), F.col(key).asc()])
    return ranked.select("position", key, value)


def sorted_values(df: DataFrame, value: str, tiebreak: str) -> DataFrame:
    """Every ``value`` with its 1-based place in descending order."""
    return with_positions(df.select(tiebreak, value), [F.col(value).desc(), F.col(tiebreak).asc()]).select(
        "position", value
    )


def approx_quantiles(
    counts: DataFrame,
    probabilities: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
    value: str = "followers",
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles of ``value``: actual values, rank error about
    ``n / accuracy``.  A mergeable sketch per task, one small final merge."""
    probs = [float(p) for p in probabilities]
    q = counts.agg(F.percentile_approx(value, probs, accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("probability"), F.col("_q").alias(value))
    return q.select(F.inline(pairs)).select(F.col("probability").cast("double"), F.col(value).cast("bigint"))


def audited_counts(exported: DataFrame, edges: DataFrame) -> DataFrame:
    """Where exported follower counts agree with the edges: ``user_id, exported, actual, status``.

    ``exported`` has ``user_id, followers`` and may name a user more than once.  One row per
    user on either side; ``status`` is ``match``, ``differs``, ``conflict`` (a user was exported
    with several counts, so ``exported`` is null) or ``missing`` (not exported).
    """
    low, high, actual = F.col("low"), F.col("high"), F.coalesce("followers", F.lit(0))
    ranges = exported.groupBy("user_id").agg(F.min("followers").alias("low"), F.max("followers").alias("high"))
    status = F.when(low.isNull(), "missing").when(low != high, "conflict").when(low == actual, "match").otherwise("differs")
    counts = follower_count(edges).withColumnRenamed("followed_id", "user_id")
    return ranges.join(counts, "user_id", "full").select(
        "user_id", F.when(low == high, low).alias("exported"), actual.alias("actual"), status.alias("status")
    )


def overtakings(accounts: DataFrame) -> DataFrame:
    """How many accounts each account was overtaken by since its count was exported, and how many it overtook.

    ``accounts`` has ``user_id``, ``exported`` and ``actual``, and gains ``overtaken_by`` and
    ``overtook``.  An account overtakes another if it had fewer followers then and has more now.

    No pairs of accounts are made.  The exported counts are numbered in order.  Two numbers
    agree in their leading binary digits up to a first digit that differs.  So for every digit the accounts are grouped by those before
    it, and a running sum over the actual counts of a group tells how many of its lower half
    now have more followers than one of the upper half.  A group holds one row for each actual
    count; as these add up to the rows of the follow graph, their number grows with its square root.
    """
    places = with_positions(accounts.select("exported").distinct(), [F.col("exported")], "place")
    last = places.agg(F.max("place")).first()[0] or 1
    pairs = accounts.groupBy("exported", "actual").agg(F.count("*").alias("accounts")).join(places, "exported")
    digits = F.explode(F.sequence(F.lit(0), F.lit(last.bit_length() - 1)))
    upper, shared = F.expr("shiftright(place, digit) % 2 = 1"), F.expr("shiftright(place, digit + 1)")
    placed = pairs.withColumn("digit", digits).withColumns({"upper": upper, "shared": shared})
    sums = placed.groupBy("digit", "shared", "actual").agg(
        F.sum(F.when(~F.col("upper"), F.col("accounts")).otherwise(0)).alias("lowers"),
        F.sum(F.when(F.col("upper"), F.col("accounts")).otherwise(0)).alias("uppers"),
    )
    group = Window.partitionBy("digit", "shared")
    so_far = group.orderBy("actual").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    passed = sums.select(
        "digit",
        "shared",
        "actual",
        (F.sum("lowers").over(group) - F.sum("lowers").over(so_far)).alias("risen"),
        (F.sum("uppers").over(so_far) - F.col("uppers")).alias("fallen"),
    )
    found = placed.join(passed, ["digit", "shared", "actual"]).groupBy("exported", "actual").agg(
        F.sum(F.when(F.col("upper"), F.col("risen")).otherwise(0)).alias("overtaken_by"),
        F.sum(F.when(~F.col("upper"), F.col("fallen")).otherwise(0)).alias("overtook"),
    )
    return accounts.join(found, ["exported", "actual"]).select(*accounts.columns, "overtaken_by", "overtook")


def daily_followers(follows: DataFrame) -> DataFrame:
    """``day, followed_id, followers``: the rows of each UTC day of ``followed_at``; undated ones share a null day."""
    return follows.groupBy(utc_day(F.col("followed_at")).alias("day"), "followed_id").agg(F.count("*").alias("followers"))


def follower_milestones(follows: DataFrame) -> DataFrame:
    """When each account got its 1st, 10th, 100th and further follower.

    Returns ``followed_id, milestone, reached_at``.  A follower counts once, from its earliest
    ``followed_at``; those without a date joined before all others and give a null time.

    All followers are sorted at once over range partitions, so those of one account may
    lie in many tasks; a milestone is then a known place in that order.
    """
    joined = follows.groupBy("followed_id", "follower_id").agg(F.min("followed_at").alias("reached_at"))
    placed = with_positions(joined, [F.col("followed_id"), F.col("reached_at"), F.col("follower_id")], "place")
    accounts = placed.groupBy("followed_id").agg(F.min("place").alias("first"), F.count("*").alias("followers"))
    powers = F.array(*[F.lit(10**k).cast("long") for k in range(19)])
    reached = F.explode(F.filter(powers, lambda n: n <= F.col("followers")))
    wanted = accounts.select("followed_id", "first", reached.alias("milestone"))
    wanted = wanted.select("followed_id", "milestone", (F.col("first") + F.col("milestone") - 1).alias("place"))
    return wanted.join(placed.select("place", "reached_at"), "place").select("followed_id", "milestone", "reached_at")
