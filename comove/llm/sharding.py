"""Even shards that keep equal texts together, by balanced label propagation."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comove.llm.common import map_batches, ranked_within, saved

GROUP = ["text_hash", "text_crc32", "size"]
# Groups with more than this part of a shard are dealt one by one; there are few of them, whatever the corpus size.
LARGE = 64


def deal_large_groups(members: list[int], room: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Deal groups, largest first, to as few shards each as the free room allows.

    A group goes to the fullest shard that holds it.  If none does, it fills the
    shard with most room, and its rest goes on in the same way.  Returns rows (group,
    first member, number of members, shard) and takes their places from ``room``.
    """
    dealt = []
    for group in sorted(range(len(members)), key=lambda g: -members[g]):
        first, left = 0, members[group]
        while left:
            fits = np.flatnonzero(room >= left)
            shard = int(fits[room[fits].argmin()] if len(fits) else room.argmax())
            taken = min(left, int(room[shard]))
            dealt.append((group, first, taken, shard))
            room[shard] -= taken
            first, left = first + taken, left - taken
    return dealt


def propagate_shards(blocks: DataFrame, room: np.ndarray) -> DataFrame:
    """Move groups of linked documents towards the shards of their members, as far as ``room`` allows.

    ``blocks`` says how many members (``n``) of a group of ``members`` documents are in
    which ``shard``.  In every round each group that has no place yet asks for the
    shard where most of its members are, among those with room for all of them; if
    none has, it asks for any shard with room, the freest most often.  Shards take
    groups in order until they are full; the others ask again.  It ends when all
    groups have a place or no shard takes one.  Returns the groups with their shard,
    without those that fit nowhere, and takes their places from ``room``.
    """
    spark, settled, waiting = blocks.sparkSession, [], blocks
    while True:
        shards = spark.createDataFrame([(s, int(r)) for s, r in enumerate(room)], "shard int, room long")
        fits = F.when(F.col("room") >= F.col("members"), F.struct("n", F.xxhash64(*GROUP, "shard"), "shard"))
        wishes = waiting.join(F.broadcast(shards), "shard").groupBy(*GROUP).agg(
            F.max("members").alias("members"), F.max(fits)["shard"].alias("shard")
        )
        ends = F.array(*(F.lit(int(end)) for end in np.cumsum(room)))
        point = F.pmod(F.xxhash64(*GROUP, F.lit(len(settled))), F.lit(max(1, int(room.sum()))))
        anywhere = F.size(F.filter(ends, lambda end: end <= point)).cast("int")
        wishes = saved(wishes.withColumn("shard", F.coalesce("shard", F.least(anywhere, F.lit(len(room) - 1)))))
        asked = ranked_within(wishes, "shard", "ahead", "members").join(F.broadcast(shards), "shard")
        asked = saved(asked.select(*GROUP, "shard", "members", (F.col("ahead") + F.col("members") <= F.col("room")).alias("taken")))
        settled.append(asked.where("taken").select(*GROUP, "shard"))
        result = asked.groupBy("taken", "shard").agg(F.sum("members").alias("n")).collect()
        for row in result:
            if row["taken"]:
                room[row["shard"]] -= row["n"]
        if len({row["taken"] for row in result}) < 2:  # all have a place, or none was taken
            return reduce(DataFrame.unionByName, settled)
        waiting = saved(waiting.join(asked.where("NOT taken").select(*GROUP), GROUP, "left_semi"))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Put every document into one of ``shards`` shards whose counts differ by one at most.

    Returns ``doc_id``, ``size`` (bytes of the text plus 16), ``text_crc32``, ``law``
    ("rows": even counts), ``shard``, ``slot`` (place in the shard, from 0 without gaps) and
    ``grown_shard`` (null under this law).

    Documents with equal texts are linked; a null text equals an empty one.  They
    start where a hash puts them.  Large groups are dealt first, over several shards at
    once if they are larger than one.  The others move, round by round, to shards that
    hold their members and have room (:func:`propagate_shards`).  Documents without
    links even out the counts.  Rows without doc_id and repeated rows are placed like
    others.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.pmod(F.xxhash64("doc_id", F.lit("start")), F.lit(shards)).cast("int").alias("start"),
    )
    rows = saved(rows)
    total = rows.count()
    quota = total // shards + (np.arange(shards) < total % shards)
    blocks = rows.groupBy(*GROUP, F.col("start").alias("shard")).agg(F.count("*").alias("n"))
    groups = blocks.groupBy(*GROUP).agg(F.sum("n").alias("members"), F.collect_list(F.struct("shard", "n")).alias("blocks"))
    blocks = saved(groups.where("members > 1").select(*GROUP, "members", F.inline("blocks")))

    # Places: the groups of every shard, then the single documents of every shard, then every large group.
    is_large = F.col("members") > total // shards // LARGE
    large = blocks.where(is_large).select(*GROUP, "members").distinct().orderBy(*GROUP).collect()
    room = quota.copy()
    runs = [(2 * shards + g, first, n, shard) for g, first, n, shard in deal_large_groups([r["members"] for r in large], room)]
    numbers = docs.sparkSession.createDataFrame(
        [(*r[:3], 2 * shards + g) for g, r in enumerate(large)], "text_hash long, text_crc32 long, size long, place int"
    )
    homes = propagate_shards(blocks.where(~is_large), room.copy()).withColumnRenamed("shard", "place")
    homes = homes.unionByName(numbers.select(*GROUP, "place"))
    homes = blocks.select(*GROUP, F.col("shard").alias("start")).join(homes, GROUP)
    placed = rows.join(homes, [*GROUP, "start"], "left").select(
        "doc_id", "size", "text_crc32", F.coalesce("place", F.col("start") + shards).alias("place")
    )
    placed = saved(placed)

    counts = np.zeros(2 * shards, np.int64)
    for row in placed.where(F.col("place") < 2 * shards).groupBy("place").count().collect():
        counts[row["place"]] = row["count"]
    runs += [(shard, 0, int(counts[shard]), shard) for shard in range(shards)]
    room -= counts[:shards]
    stay = np.minimum(counts[shards:], room)
    runs += [(shards + shard, 0, int(stay[shard]), shard) for shard in range(shards)]
    room -= stay
    for shard in range(shards):
        first = int(stay[shard])
        while first < counts[shards + shard]:
            target = int(room.argmax())
            taken = min(int(counts[shards + shard]) - first, int(room[target]))
            runs.append((shards + shard, first, taken, target))
            room[target] -= taken
            first += taken
    table = np.array([run for run in runs if run[2]], np.int64).reshape(-1, 4)
    slots, filled = np.zeros(len(table), np.int64), np.zeros(shards, np.int64)
    for i, (_, _, n, shard) in enumerate(table):
        slots[i] = filled[shard]
        filled[shard] += n
    key = (table[:, 0] << 44) + table[:, 1]
    by_key = np.argsort(key)
    key, table, slots = key[by_key], table[by_key], slots[by_key]

    def settle(batches):
        for batch in batches:
            place, rank = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (3, 4))
            run = np.searchsorted(key, (place << 44) + rank, side="right") - 1
            slot = slots[run] + rank - table[run, 1]
            law = pa.array(["rows"] * len(slot), pa.string())
            shard = pa.array(table[run, 3], pa.int32())
            columns = [*batch.columns[:3], law, shard, pa.array(slot, pa.int64()), pa.nulls(len(slot), pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    ranked = ranked_within(placed, "place", "rank").select("doc_id", "size", "text_crc32", "place", "rank")
    schema = "doc_id long, size long, text_crc32 long, law string, shard int, slot long, grown_shard int"
    return map_batches(ranked, settle, schema)
