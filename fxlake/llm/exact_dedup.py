"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, with the document that
stands for each text.  A batch is first reduced to one row per digest and then
anti-joined with the index bucket by bucket, without shuffling the index, and
what is new is appended.  The index then tells which document stays for each
text.  A batch that was interrupted can simply be run again.

Texts are equal when they agree after all whitespace (space, tab, line feed,
vertical tab, form feed, carriage return) is deleted.  A null text counts as
empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BLANKS = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class DigestIndex:
    """The index table; create it once and use it for all batches of a corpus."""

    spark: SparkSession
    name: str
    buckets: int = 64

    def read(self) -> DataFrame:
        if self.spark.catalog.tableExists(self.name):
            return self.spark.table(self.name)
        return self.spark.createDataFrame([], "digest binary, keep_id long")

    def append(self, rows: DataFrame) -> None:
        (rows.repartition(self.buckets, "digest").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.name))

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")


def deduplicate(documents: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add a batch to the index; per row: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the longest original stays, then the least id, unless an
    earlier batch already stored that text: then the stored document stays.
    ``group_size`` counts the batch's rows.  Of repeated rows with one id, all
    count as kept.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.length(text).alias("length"),
                            F.unhex(F.sha2(F.translate(text, _BLANKS, ""), 256)).alias("digest")).checkpoint()
    groups = (rows.groupBy("digest").agg(F.max(F.struct("length", (-F.col("id")).alias("id"))).alias("best"),
                                         F.count("*").alias("group_size"))
              .select("digest", (-F.col("best.id")).alias("keep_id"), "group_size").checkpoint())
    index.append(groups.join(index.read().hint("merge"), "digest", "left_anti").select("digest", "keep_id"))
    judged = groups.drop("keep_id").join(index.read().hint("merge"), "digest")
    return (rows.join(judged, "digest")
            .select("id", "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
