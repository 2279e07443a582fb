"""Dealing groups of rows that must be compared into tasks of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_blocks(members: DataFrame, group: list[str], size: str, most: int) -> DataFrame:
    """Give members of groups (columns ``group``) the blocks in which they meet all others of their group.

    Adds ``block`` (long), ``left`` and ``right``. Groups of a total ``size`` up to ``most`` share
    blocks of about that size. A larger group is cut into n parts by hash and gets a block for
    each pair of parts, so a member is in n blocks and no block holds more than about twice
    ``most``. A member with part p and a pair's other part q has ``left`` = min(p, q), ``right`` =
    max(p, q) and ``part`` = p.
    """
    sizes = members.groupBy(*group).agg(F.sum(size).alias("whole"), F.count(F.lit(1)).alias("count")).where("`count` > 1")
    total = sizes.agg(F.sum("whole")).first()[0] or 0
    shared = max(1, math.ceil(total / most))
    parts = F.ceil(F.col("whole") / most)
    dealt = members.join(sizes.select(*group, parts.cast("int").alias("parts")), group).withColumn(
        "part", F.pmod(F.xxhash64("id", F.lit("part")), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    dealt = dealt.select("*", other).withColumns({"left": F.least("part", "other"), "right": F.greatest("part", "other")})
    key = F.xxhash64(*group)
    block = F.when(F.col("parts") == 1, F.pmod(key, F.lit(shared))).otherwise(F.xxhash64(*group, "left", "right"))
    return dealt.withColumn("block", block).drop("parts", "other")
