"""Deals the records of a keyed topic out to new partitions so that all carry the same load.

A keyed log keeps a key in one partition, and with it the order of its records.  A key with
much of the load then makes its partition slow.  Here every ordinary key stays whole, while
the records of hot keys are spread over all partitions and fill them up to the same level.

Nothing is sorted as a whole.  Keys are laid out by a hash in ranges, with one carried total
for each range, and records are numbered within minutes of arrival, with one carried
total for each minute.  The driver holds one number for each partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.functions.timestamps import minute_end_millis
from tickforge.operators.scan import row_index, running_aggregate

POSITION = ["topic", "msg_partition", "msg_offset"]
#: Ranges of key hashes whose totals are carried on from one to the next.
KEY_RANGES = 4096
#: Share of a partition's even load from which a key is hot, and from which a partition is overloaded.
HOT_SHARE, MOST_LOAD = 0.1, 1.1


def even_quotas(loads: list[int], more: int) -> list[int]:
    """How many of ``more`` records each partition takes to bring all to the same level, lowest first."""
    quotas = [0] * len(loads)
    order = sorted(range(len(loads)), key=lambda i: loads[i])
    left = more
    for n in range(len(order), 0, -1):  # the n lowest partitions share what is left, if they all lie below its level
        level, extra = divmod(sum(loads[i] for i in order[:n]) + left, n)
        if loads[order[n - 1]] <= level:
            for at, i in enumerate(order[:n]):
                quotas[i] = level - loads[i] + (at < extra)
            break
    return quotas


def _slot(number: Column, total: int, quotas: list[int]) -> Column:
    """Partition of a free record by its number: every partition gets its quota, in turns rather than runs."""
    step = max(1, int(total * (math.sqrt(5) - 1) / 2))
    while math.gcd(step, total) != 1:
        step += 1
    turn = F.pmod(number.cast("decimal(19,0)") * F.lit(step).cast("decimal(19,0)"), F.lit(total).cast("decimal(19,0)"))
    ends = [sum(quotas[:i + 1]) for i in range(len(quotas))]
    return F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= turn))


def split_hot_keys(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every record once, with ``hot``, ``new_partition`` and ``new_offset``.

    A key (null is none) with more than a tenth of an even partition load is hot.  Records of
    any other key share a partition; those of hot keys and those without a key go where there
    is room.  No partition gets more than 1.1 times the even load, rounded up.  Offsets
    count from 0 in order of arrival time and old position, so the records of a key keep
    their order within a partition.  ``partitions`` defaults to the present number.
    """
    records = messages.dropDuplicates(POSITION)
    keys = records.groupBy("msg_key").agg(F.count("*").alias("records")).persist()
    if partitions is None:
        partitions = messages.select("msg_partition").distinct().count() or 1
    total = keys.agg(F.sum("records")).first()[0] or 0
    hot = F.col("msg_key").isNotNull() & (F.col("records") * partitions > F.lit(HOT_SHARE) * total)
    free = F.col("msg_key").isNull() | hot
    whole = keys.where(~free).withColumn("_hash", F.xxhash64("msg_key")).withColumn("_range", F.pmod("_hash", F.lit(KEY_RANGES)))
    whole = running_aggregate(whole, [], "_range", ["_hash", "msg_key"], F.col("records"), "sum", "_before", include_current=False)
    fixed = total - (keys.where(free).agg(F.sum("records")).first()[0] or 0)
    part = F.floor(F.coalesce("_before", F.lit(0)).cast("decimal(19,0)") * partitions / F.lit(max(fixed, 1))).cast("int")
    whole = whole.select("msg_key", part.alias("_own")).persist()

    dealt = records.join(keys.where(free & F.col("msg_key").isNotNull()).select("msg_key", F.lit(True).alias("hot")), "msg_key", "left")
    dealt = dealt.join(whole, "msg_key", "left").withColumn("hot", F.coalesce("hot", F.lit(False)))
    dealt = dealt.withColumn("_minute", minute_end_millis(F.col("arrival_ts")))
    placed = keys.join(whole, "msg_key").groupBy("_own").agg(F.sum("records").alias("n")).collect()
    loads = [0] * partitions
    for row in placed:
        loads[row._own] = row.n
    order = ["arrival_ts", *POSITION]
    loose = row_index(dealt.where(F.col("_own").isNull()), [], "_minute", order, "_number")
    if total > fixed:
        loose = loose.withColumn("_own", _slot(F.col("_number"), total - fixed, even_quotas(loads, total - fixed)))
    dealt = dealt.where(F.col("_own").isNotNull()).unionByName(loose.drop("_number")).withColumnRenamed("_own", "new_partition")
    return row_index(dealt, ["new_partition"], "_minute", order, "new_offset").drop("_minute")
