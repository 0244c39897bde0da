"""Mix sources to target weights by whole copies of documents.

Every source gets a target number of words; each of its documents should then
be taken ``target / source size`` times.  The whole part of that ratio is
taken for certain.  What remains is a probability for one more copy, settled
by pivotal rounding: two undecided documents exchange probability, weighted by
their sizes, until one of them is certainly in or out.  The exchange keeps the
expected copies of each document and the words of the pair, so only the last
undecided document of a source can miss the target.  Large documents are
settled first, and smaller ones make up for what the last large one missed.

The pairing runs as a reduction tree.  Documents are spread over small blocks,
each block leaves at most one undecided document, and these form the blocks of
the next level.  Draws are hashes of the ids, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Undecided documents that one block settles, on average.
BLOCK = 64
WEIGHTS = (3.0, 1.0, 2.0)
#: Sizes, relative to the mean of a source, that separate what is settled first from what is settled later.
BANDS = (1.0, 0.125)
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, volume: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Per source: ``source_size``, ``target`` words, and the ``whole`` copies and the chance ``p`` of one more.

    Sources in code-point order, null last, take the weights in turn and share
    ``volume`` times all words.  A target stops at ``most`` times the source's
    size; what is left over goes to the others by weight.  One row per source.
    """
    in_order, by_limit = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("limit", "nth")
    listed = F.array(*[F.lit(w) for w in weights])
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("nth", F.row_number().over(in_order))
               .withColumn("weight", F.get(listed, (F.col("nth") - 1) % len(weights)))
               .withColumn("limit", most * F.col("source_size") / F.col("weight")))
    everything = Window.partitionBy()
    stopped = F.sum(most * F.col("source_size")).over(by_limit.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    # words per unit of weight if all sources with a lower limit have stopped
    level = (volume * F.sum("source_size").over(everything) - F.coalesce(stopped, F.lit(0.0))) / open_weight
    ratio = F.when(F.col("source_size") > 0,
                   F.least(F.col("target") / F.greatest("source_size", F.lit(1)), F.lit(most))).otherwise(0.0)
    return (sources.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("limit"), F.col("level"))).over(everything))
            .withColumn("target", F.least("limit", F.coalesce("level", "limit")) * F.col("weight"))
            .select("source", "nth", "source_size", "target", F.floor(ratio).cast("int").alias("whole"),
                    (ratio - F.floor(ratio)).alias("p")))


def _draw(*parts: Column | str) -> Column:
    """A number from 0 to 1 that depends on the parts only."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 53)) / F.lit(float(1 << 53))


def _settle(state: Column, other: Column) -> Column:
    """One exchange between the open document and the next: one of them is settled, the other stays open."""
    held, ratio = state["open"], other["size"] / state["open"]["size"]
    gain = F.least(1 - held["p"], other["p"] * ratio)
    loss = F.least(held["p"], (1 - other["p"]) * ratio)
    up = _draw(held["id"], other["id"], F.lit("exchange")) * (gain + loss) < loss
    first = F.when(up, 1 - held["p"] <= other["p"] * ratio).otherwise(held["p"] <= (1 - other["p"]) * ratio)
    left = F.when(first, F.when(up, other["p"] - (1 - held["p"]) / ratio).otherwise(other["p"] + held["p"] / ratio)) \
        .otherwise(F.when(up, held["p"] + other["p"] * ratio).otherwise(held["p"] - (1 - other["p"]) * ratio))
    stays, done = F.when(first, other).otherwise(held), F.when(first, held).otherwise(other)
    return F.struct(F.struct(stays["draw"].alias("draw"), stays["id"].alias("id"), stays["size"].alias("size"),
                             left.alias("p")).alias("open"),
                    F.concat(state["done"], F.array(F.struct(done["id"].alias("id"), done["size"].alias("size"),
                                                             (up == first).alias("more")))).alias("done"))


def round_dependently(open_rows: DataFrame, group: str = "nth") -> DataFrame:
    """Settle rows ``(group, id, size, p)`` with sizes above 0: adds ``more``, true for one more copy.

    Per group the sum of ``size * p`` stays within one row's size.
    """
    decided = None
    while True:
        sizes = open_rows.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        most = sizes.agg(F.max("blocks")).first()[0]
        block = F.pmod(F.xxhash64("id", F.lit(most)), F.col("blocks"))
        rows = F.struct(F.xxhash64("id").alias("draw"), "id", "size", "p")
        blocks = (open_rows.join(sizes, group).groupBy(group, block.alias("block"))
                  .agg(F.sort_array(F.collect_list(rows)).alias("rows")))
        start = F.struct(F.get("rows", F.lit(0)).alias("open"),
                         F.array().cast("array<struct<id:bigint,size:bigint,more:boolean>>").alias("done"))
        settled = blocks.select(group, F.aggregate(F.slice("rows", 2, F.size("rows")), start, _settle)
                                .alias("state")).checkpoint()
        part = settled.select(group, F.inline("state.done"))
        decided = part if decided is None else decided.union(part)
        open_rows = settled.select(group, "state.open.id", "state.open.size", "state.open.p")
        if not most or most == 1:
            last = open_rows.select(group, "id", "size", (_draw("id", F.lit("last")) < F.col("p")).alias("more"))
            return decided.union(last)


def _settle_by_size(rows: DataFrame) -> DataFrame:
    """Settle large documents first; the next smaller band shifts its chances by what is missing or too much."""
    means = rows.groupBy("nth").agg(F.avg("size").alias("mean"))
    relative = F.col("size") / F.col("mean")
    band = sum((relative < edge).cast("int") for edge in BANDS)
    rows = rows.join(means, "nth").select("nth", "id", "size", "p", band.alias("band")).checkpoint()
    settled = None
    for k in range(len(BANDS) + 1):
        part = rows.where(F.col("band") == k)
        if settled is not None:
            due = (rows.where(F.col("band") <= k).groupBy("nth")
                   .agg(F.sum(F.when(F.col("band") < k, F.col("size") * F.col("p"))).alias("wanted"),
                        F.sum(F.when(F.col("band") == k, F.col("size"))).alias("room")))
            got = settled.groupBy("nth").agg(F.sum(F.when(F.col("more"), F.col("size")).otherwise(0)).alias("got"))
            shift = due.join(got, "nth").select("nth", ((F.col("wanted") - F.col("got")) / F.col("room")).alias("shift"))
            p = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("p") + F.coalesce("shift", F.lit(0.0))))
            part = part.join(shift, "nth", "left").select("nth", "id", "size", p.alias("p"))
        decided = round_dependently(part.select("nth", "id", "size", "p"))
        settled = decided if settled is None else settled.union(decided)
    return settled


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, volume: float = 1.5, most: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per row: ``id``, ``size`` in words, ``source_size``, the source's ``target`` and ``copies`` to take.

    Null and blank texts have size 0 and are taken as often as the whole part
    of their source's ratio says.  Repeated rows are decided one by one.
    """
    sized = documents.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).alias("source"),
                             F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")
                             ).checkpoint()
    targets = source_targets(sized, weights, volume, most).checkpoint()
    rows = (sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
            .select("nth", "id", "size", "p").checkpoint())
    undecided = (F.col("size") > 0) & (F.col("p") > 0)
    more = _settle_by_size(rows.where(undecided))
    certain = rows.where(~undecided).select("nth", "id", "size", F.lit(False).alias("more"))
    return (more.union(certain).join(targets, "nth")
            .select("id", "size", "source_size", "target", (F.col("whole") + F.col("more").cast("int")).alias("copies")))


def take_mixture(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                 **options) -> DataFrame:
    """The documents themselves, each as often as the mix takes it, with the same columns.

    Rows that share an id are taken equally often.  A row without an id is
    known by its text and source instead.
    """
    known = F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_col, source_col))
    copies = (mix_sources(documents.withColumn(id_col, known), id_col=id_col, text_col=text_col, source_col=source_col,
                          **options).groupBy("id")
              .agg(F.max("copies").alias("copies")).where(F.col("copies") > 0))
    packed = documents.select(known.alias("id"), F.struct(*documents.columns).alias("document"))
    return (packed.join(copies, "id").select("document", F.explode(F.sequence(F.lit(1), "copies")))
            .select("document.*"))
