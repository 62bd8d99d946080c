"""Car readings together with the environment measured last before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions.geo import finite_number
from railspark.operators.ordinal import number_rows, sample_every_nth
from railspark.operators.records import humidity, temperature

SEGMENT_ROWS = 100_000


def environment_at_readings(numbered: DataFrame, every: int = 11, seed: int = 0) -> DataFrame:
    """Each reading with the environment record that was measured last by then on the same run.

    ``numbered`` has ``seq``, ``source_file``, ``somat_time`` and ``kmh``; the
    environment is recorded at every ``every``-th reading. Of records taken at the same
    time the later ``seq`` counts. Adds ``env_seq``, ``age_seconds``, ``temperature`` and
    ``humidity``, which are NULL where no record came before or the reading has no usable time.

    Records and readings are put in order of time together, and each reading takes the last
    record above it. That order is cut into segments of bounded size, so a run may have any
    length; what a segment hands on is its last record.
    """
    timed = numbered.select("seq", "source_file", "somat_time", "kmh", finite_number("somat_time").alias("_time"))
    records = sample_every_nth(timed, every).where("_time IS NOT NULL").select(
        "source_file", "_time", F.lit(0).alias("_kind"), "seq"
    )
    both = timed.withColumn("_kind", F.lit(1)).unionByName(records, allowMissingColumns=True)
    ordered = number_rows(both, ["source_file", "_time", "_kind", "seq"], "_at").select(
        "*",
        F.floor(F.col("_at") / SEGMENT_ROWS).alias("_segment"),
        F.when(F.col("_kind") == 0, F.struct("_time", "seq")).alias("_record"),
    )
    before = Window.partitionBy("source_file").orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (
        ordered.groupBy("source_file", "_segment")
        .agg(F.max("_record").alias("_last"))
        .select("source_file", "_segment", F.max("_last").over(before).alias("_earlier"))
    )
    within = Window.partitionBy("source_file", "_segment").orderBy("_at")
    found = (
        ordered.withColumn("_record", F.max("_record").over(within))
        .where("_kind = 1")
        .join(handed_on, ["source_file", "_segment"])
        .withColumn("_record", F.when(F.col("_time").isNotNull(), F.coalesce("_record", "_earlier")))
        .select("*", F.col("_record.seq").alias("env_seq"))
    )
    drawn = {"temperature": temperature(seed, "env_seq"), "humidity": humidity(seed, "env_seq")}
    return found.select(
        "seq",
        "source_file",
        F.col("somat_time").alias("somattime"),
        "kmh",
        "env_seq",
        (F.col("_time") - F.col("_record._time")).alias("age_seconds"),
        *[F.when(F.col("env_seq").isNotNull(), value).alias(name) for name, value in drawn.items()],
    )
