"""Even shards that keep linked documents together.

Balanced label propagation: rows start in shards by hash; then, in rounds,
linked rows move to the shard where most of their neighbours are, as far as
that shard's quota has room.  Neighbours are rows with the same link value,
for instance the same text.  Rows without neighbours are fillers: they give
way where a shard is too full and make up what another lacks, so shard sizes
end at most one row apart.

A round exchanges counts per link and shard, so the rows of a large group are
never gathered.  Positions within a shard come from counts of small blocks,
never from sorting a whole shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hash ranges in which a round hands out a shard's free room.
RANGES = 256


def _move(rows: DataFrame, n_shards: int, quota: int) -> DataFrame:
    """One round: linked rows move towards their neighbours while there is room."""
    held = {r[0]: r[1] for r in rows.where("linked").groupBy("shard").count().collect()}
    room = {s: quota - held.get(s, 0) for s in range(n_shards)}
    free = [s for s in range(n_shards) if room[s] > 0]
    places = rows.where("linked").groupBy("link", "shard").count()
    best = (places.where(F.col("shard").isin(free)).groupBy("link")
            .agg(F.max(F.struct("count", (-F.pmod(F.xxhash64("link", "shard"), F.lit(1 << 30))).alias("tie"),
                                "shard")).alias("best")))
    # rows of a shard that already holds more of the link stay there
    wishes = (places.join(best, "link")
              .where((F.col("shard") != F.col("best.shard")) & (places["count"] <= F.col("best.count")))
              .select("link", "shard", F.col("best.shard").alias("to"), places["count"]).checkpoint())
    part = F.pmod(F.xxhash64("link"), F.lit(RANGES)).cast("int")
    asked = {(r["to"], r["part"]): r["n"] for r in
             wishes.groupBy("to", part.alias("part")).agg(F.sum("count").alias("n")).collect()}
    shares = []
    for to in free:
        left = room[to]
        for k in range(RANGES):
            n = asked.get((to, k), 0)
            if n:
                shares.append((to, k, min(1.0, left / n)))
                left = max(0, left - n)
    if not shares:
        return rows
    granted = F.broadcast(rows.sparkSession.createDataFrame(shares, "to int, part int, share double"))
    moves = wishes.withColumn("part", part).join(granted, ["to", "part"]).select("link", "shard", "to", "share")
    lucky = F.pmod(F.xxhash64("id", "link"), F.lit(1 << 30)) / float(1 << 30) < F.col("share")
    return (rows.join(moves, ["link", "shard"], "left")
            .select("id", "link", "linked", F.when(lucky, F.col("to")).otherwise(F.col("shard")).alias("shard")))


def _numbered(rows: DataFrame, n_rows: int, n_shards: int) -> DataFrame:
    """Adds ``position``: gapless from 0 in each shard, linked rows first and link by link."""
    side = max(1, math.ceil((n_rows / n_shards) ** 0.25))

    def part(*of: str) -> Column:
        return F.pmod(F.xxhash64(*of), F.lit(side)).cast("int")

    blocks = ["shard", "filler", "coarse", "fine"]
    rows = rows.select("id", "link", "shard", (~F.col("linked")).alias("filler"), part("link").alias("coarse"),
                       part("id", "link").alias("fine"))
    counts = rows.groupBy(blocks).count()
    before = Window.partitionBy("shard").orderBy(blocks[1:]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*blocks, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy(blocks).orderBy("link", "id"))
    return (rows.withColumn("nth", within).join(offsets, blocks)
            .select("id", "shard", (F.col("offset") + F.col("nth") - 1).alias("position")))


def balanced_shards(rows: DataFrame, n_shards: int, rounds: int = 3) -> DataFrame:
    """Place rows ``(id, link)`` into shards: returns ``id``, ``shard`` and ``slot``.

    Shards hold equally many rows, or one more in the first ones; slots count
    from 0 without gaps.  Null links and ids are fine, a null link is linked
    with nothing, and repeated rows are placed one by one.
    """
    sizes = rows.groupBy("link").agg((F.count("*") > 1).alias("linked"))
    start = F.pmod(F.xxhash64("id", F.lit("start")), F.lit(n_shards)).cast("int")
    placed = (rows.join(sizes, "link", "left")
              .select("id", "link", F.coalesce("linked", F.lit(False)).alias("linked"), start.alias("shard")).checkpoint())
    n_rows = placed.count()
    quotas = [n_rows // n_shards + (s < n_rows % n_shards) for s in range(n_shards)]
    for _ in range(rounds):
        placed = _move(placed, n_shards, quotas[-1]).checkpoint()
    held = {r[0]: r[1] for r in placed.groupBy("shard").count().collect()}
    released, spare, gaps, lacking = [], 0, [], 0
    for s, quota in enumerate(quotas):
        released.append(spare)
        spare += max(0, held.get(s, 0) - quota)
        lacking += max(0, quota - held.get(s, 0))
        gaps.append(lacking)

    def listed(values: list[int]) -> Column:
        return F.array(*[F.lit(v).cast("long") for v in values])

    stays = F.col("position") < F.get(listed(quotas), F.col("shard"))
    extra = F.get(listed(released), F.col("shard")) + F.col("position") - F.get(listed(quotas), F.col("shard"))
    to = F.size(F.filter(listed(gaps), lambda end: end <= F.col("extra")))
    # the last free slots of a shard are filled upwards to its quota
    filled = F.get(listed(quotas), F.col("to")) - F.get(listed(gaps), F.col("to")) + F.col("extra")
    return (_numbered(placed, n_rows, n_shards).withColumn("extra", extra).withColumn("to", to)
            .select("id", F.when(stays, F.col("shard")).otherwise(F.col("to")).cast("int").alias("shard"),
                    F.when(stays, F.col("position")).otherwise(filled).cast("long").alias("slot")))


def text_link(text_col: str = "text") -> Column:
    """A link value that equal texts share; null for a null text."""
    return F.when(F.col(text_col).isNotNull(), F.xxhash64(text_col))


def shard_documents(documents: DataFrame, n_shards: int = 16, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The documents with ``shard`` and ``slot``; equal texts are kept together as far as sizes allow.

    Any columns of those names in the input are replaced.
    """
    places = balanced_shards(documents.select(F.col(id_col).alias("id"), text_link(text_col).alias("link")), n_shards)
    by_id = places.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("shard", "slot"))).alias("places"))
    # copies of a document take its places in turn
    nth = F.row_number().over(Window.partitionBy("id").orderBy("id")) - 1
    names = [c for c in documents.columns if c not in ("shard", "slot")]
    packed = documents.select(F.col(id_col).alias("id"), F.struct(*names).alias("document")).withColumn("nth", nth)
    return packed.join(by_id, packed["id"].eqNullSafe(by_id["id"])).select("document.*", F.get("places", "nth").alias("place")) \
        .select(*[F.col(c) for c in names], "place.shard", "place.slot")
