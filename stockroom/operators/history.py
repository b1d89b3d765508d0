"""History of profiles: which value each field had, and in which batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom import schemas
from stockroom.sources.landing import REQUEST_KEY
from stockroom.sources.payloads import parse_profiles


def profile_answers(registry: DataFrame, status: DataFrame, records: DataFrame) -> DataFrame:
    """(id, batch_id, values) of each batch's profile response under a registered id and its own ticker.

    ``values`` are the stored fields, NULL where the response was empty or named another ticker.
    Failed responses say nothing and are passed over. ``records`` are those of ok responses.
    """
    own = registry.select(F.col("id").alias("symbol_id"), F.col("symbol").alias("key"))
    answers = (status.filter((F.col("endpoint") == schemas.PROFILE_ENDPOINT) & (F.col("status") != "failed"))
               .join(own, ["symbol_id", "key"]).select(*REQUEST_KEY))
    first = records.groupBy(*REQUEST_KEY).agg(F.min_by("record", F.struct("seq", "record")).alias("record"))
    parsed = parse_profiles(first)
    fields = [name for name, _ in schemas.PROFILE_FIELDS]
    values = F.struct(*[F.when(F.col("rec_symbol") == F.col("key"), F.col(name)).alias(name) for name in fields])
    return answers.join(parsed, REQUEST_KEY, "left").select(F.col("symbol_id").alias("id"), "batch_id", values.alias("values"))


def field_intervals(answers: DataFrame) -> DataFrame:
    """One row per id, field and run of equal values in consecutive answers: from_batch, until_batch and the value.

    Answers are compared whole with the one before, and only the fields that changed go on, so the rows
    follow the changes rather than the batches.
    """
    by_batch = Window.partitionBy("id").orderBy("batch_id")

    def entry(name: str, kind: T.DataType) -> Column:
        value, before = F.col(f"values.`{name}`"), F.col(f"before.`{name}`")
        number = isinstance(kind, (T.DoubleType, T.LongType))
        return F.struct(
            F.lit(name).alias("field"), (F.col("before").isNull() | ~value.eqNullSafe(before)).alias("changed"),
            (value.cast("double") if number else F.lit(None).cast("double")).alias("number_value"),
            (F.lit(None).cast("string") if number else value.cast("string")).alias("text_value"))

    entries = F.filter(F.array(*[entry(*field) for field in schemas.PROFILE_FIELDS]), lambda e: e["changed"])
    changes = (answers.withColumn("before", F.lag("values").over(by_batch))
               .select("id", F.col("batch_id").alias("from_batch"), F.explode(entries).alias("e")))
    later = Window.partitionBy("id", "field").orderBy("from_batch")
    return changes.select("id", "e.field", "from_batch", "e.number_value", "e.text_value").withColumn(
        "until_batch", F.lead("from_batch").over(later)).select(
        "id", "field", "from_batch", "until_batch", "number_value", "text_value")
