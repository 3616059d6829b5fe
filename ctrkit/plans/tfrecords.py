"""TFRecord export and import of a day's CTR samples, ``(spark, base_dir)`` jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.operators import samples as S
from ctrkit.plans.samples import SAMPLE_COLUMNS
from ctrkit.session import local_path, run_folder
from ctrkit.sources import tfrecord
from ctrkit.sources.tables import read_table

SHARDS = 50


def ctr_sample_schema(spark: SparkSession, base_dir: str) -> str:
    """The DDL of a CTR sample row (the record layout of the export)."""
    log = read_table(spark, base_dir, "ad_log")
    types = {f.name: f.dataType.simpleString() for f in log.schema.fields}
    types["bid_floor"] = "float"
    types["label"] = "float"
    return ", ".join(f"{c} {types[c]}" for c in SAMPLE_COLUMNS)


def _last_log_day(spark: SparkSession, base_dir: str) -> dt.date:
    log = S.with_partition_day(read_table(spark, base_dir, "ad_log"))
    return log.agg(F.max("p_day")).first()[0]


def day_samples(spark: SparkSession, base_dir: str, day: dt.date,
                min_rows: int = S.CTR_MIN_ROWS) -> DataFrame:
    """The CTR samples of one day (empty when the day is gated out)."""
    log = S.with_partition_day(read_table(spark, base_dir, "ad_log"))
    rows = S.build_ctr_samples(log.where(F.col("p_day") == F.lit(day)), min_rows)
    return rows.select(*SAMPLE_COLUMNS)


def export_day(samples: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write a day's samples as exactly ``shards`` record files."""
    tfrecord.register(samples.sparkSession)
    (samples.repartition(shards).write.format("tfrecord").mode("overwrite")
     .option("path", path).option("shards", shards).save())


def shard_counts(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """(shard, records) for every record file."""
    tfrecord.register(spark)
    files = tfrecord.record_files(local_path(path))
    shards = spark.createDataFrame([(tfrecord.shard_of(f),) for f in files], "shard int")
    rows = (spark.read.format("tfrecord").schema(f"{tfrecord.SHARD_COLUMN} int, {schema_ddl}")
            .load(local_path(path)))
    counts = rows.groupBy(F.col(tfrecord.SHARD_COLUMN).alias("shard")).agg(
        F.count(F.lit(1)).alias("records"))
    return (shards.join(counts, "shard", "left")
            .select("shard", F.coalesce("records", F.lit(0)).cast("long").alias("records")))


def export_sample_tfrecords(spark: SparkSession, base_dir: str, day=None,
                            shards: int = SHARDS, min_rows: int = S.CTR_MIN_ROWS,
                            out: str | None = None) -> DataFrame:
    """A day's CTR samples as sharded TFRecord files; rows per written file.

    They lie in a folder of the day under ``out``, by default a new folder.
    Exporting a day again replaces its files.
    """
    day = day or _last_log_day(spark, base_dir)
    path = f"{out or run_folder(spark, 'tfrecords')}/day={day.strftime('%Y%m%d')}"
    export_day(day_samples(spark, base_dir, day, min_rows), local_path(path), shards)
    counts = shard_counts(spark, path, ctr_sample_schema(spark, base_dir))
    return counts.select(F.lit(day).cast("date").alias("day"), "shard", "records")


def read_sample_tfrecords(spark: SparkSession, base_dir: str, day=None,
                          min_rows: int = S.CTR_MIN_ROWS) -> DataFrame:
    """Exported TFRecord files of a day read back into typed sample columns."""
    day = day or _last_log_day(spark, base_dir)
    path = local_path(f"{run_folder(spark, 'tfrecords')}/day={day.strftime('%Y%m%d')}")
    export_day(day_samples(spark, base_dir, day, min_rows), path)
    tfrecord.register(spark)
    return (spark.read.format("tfrecord").schema(ctr_sample_schema(spark, base_dir))
            .load(path).select(*SAMPLE_COLUMNS))


# Reference SQL: reading back the export gives the last day's CTR samples.
def _read_back_sql() -> str:
    from ctrkit.plans.samples import BUILD_CTR_SAMPLES_SQL
    return (f"SELECT * FROM ({BUILD_CTR_SAMPLES_SQL}) "
            "WHERE year || month || day = (SELECT max(year || month || day) FROM ad_log)")


READ_SAMPLE_TFRECORDS_SQL = _read_back_sql()
