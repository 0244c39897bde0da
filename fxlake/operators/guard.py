"""Hold back quotes that look like typing errors until the next quote decides on them."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ACCEPTED, CONFIRMED, REJECTED, OPEN = "accepted", "confirmed", "rejected", "open"


def judge_quotes(quotes: DataFrame, limit: float) -> DataFrame:
    """Add ``level`` and ``status`` to each currency's quotes, taken by ``received_at`` and ``quote_id``.

    The level is the last accepted quote.  A quote further than ``limit`` from
    it is held.  If the next one confirms it by standing near it and not near
    the level, that next one is accepted and becomes the level.

    Rows need ``known_level`` and ``known_status``: null, or for a currency's
    first row an earlier verdict from which to go on.  Tasks read their rows
    in order and keep two numbers, so a currency of any length fits.
    """
    in_turn = ["received_at", "quote_id"]
    ordered = (quotes.withColumn("next_quote", F.lead("quote").over(Window.partitionBy("currency").orderBy(*in_turn)))
               .sortWithinPartitions("currency", *in_turn))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        currency = level = held = None
        for batch in batches:
            levels, accepted = [], []
            for name, quote, known_level, known_status in zip(
                    *[batch[c].to_pylist() for c in ("currency", "quote", "known_level", "known_status")]):
                if name != currency:
                    currency, level, held = name, known_level, None
                if known_status is None:
                    fits = level is None or any(x is not None and abs(quote / x - 1) <= limit for x in (level, held))
                else:
                    fits = known_status == ACCEPTED
                levels.append(level)
                accepted.append(fits)
                level, held = (quote, None) if fits else (level, quote)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(levels, pa.float64()), pa.array(accepted, pa.bool_())],
                                             names=[*batch.schema.names, "level", "accepted"])

    def near(x: str) -> Column:
        return F.abs(F.col("next_quote") / F.col(x) - 1) <= limit

    schema = T.StructType([*ordered.schema.fields, T.StructField("level", T.DoubleType()), T.StructField("accepted", T.BooleanType())])
    status = (F.when(F.col("accepted"), ACCEPTED).when(F.col("next_quote").isNull(), OPEN)
              .when(near("quote") & ~near("level"), CONFIRMED).otherwise(REJECTED))
    return ordered.mapInArrow(judge, schema).withColumn("status", status).drop("next_quote", "accepted")
