"""Deterministic, partition-independent sampling expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_fraction_hit(key: Column, fraction: float, seed: int = 42) -> Column:
    """True when ``key`` falls in a reproducible ``fraction`` of the key space.

    The first eight hex digits of ``md5('<seed>:<key>')``, read as an unsigned
    32-bit integer, are compared with ``fraction * 2^32``.  The decision depends
    on the key alone, so it is the same under any partitioning and any rerun.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return head < F.lit(fraction * 2.0**32)
