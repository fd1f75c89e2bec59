"""Reading landed tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postlens.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (a ``<name>.parquet`` file or directory)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever file system it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(place)


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory in whatever file system it names; false when it does not exist."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the landed files of table ``name`` in ``folder`` as a stream.

    Files named ``<name>.parquet`` (and, for a landing directory, every parquet
    file under ``<name>.parquet/``) are picked up as they appear.
    """
    schema = TABLES[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = table_path(folder, name)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def read_statuses(spark: SparkSession, path: str, streaming: bool = False, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed statuses (JSON lines or Parquet) with the declared schema, as a batch or a stream."""
    from postlens.sources.schemas import STATUSES

    if fmt not in ("parquet", "json"):
        raise ValueError("statuses are read from 'parquet' or 'json' files")
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(STATUSES).format(fmt)
    if fmt == "json":
        reader = reader.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


def read_messages(spark: SparkSession, source: str, channels: list[str] | None = None, streaming: bool = False,
                  fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Channel messages as ``(channel, kafka_partition, kafka_offset, kafka_ts, key, value)``.

    ``fmt='kafka'`` subscribes to the channels on a broker (``options`` carry
    ``kafka.bootstrap.servers`` and the like); any file format reads landed
    messages with the declared schema. ``channels`` keeps only those channels.
    """
    from pyspark.sql import functions as F

    from postlens.sources.schemas import CHANNEL_MESSAGES

    opts = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream if streaming else spark.read
        if channels:
            opts.setdefault("subscribe", ",".join(channels))
        raw = reader.format("kafka").options(**opts).load()
        df = raw.select(
            F.col("topic").alias("channel"), F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_ts"),
            F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        )
    else:
        reader = spark.readStream if streaming else spark.read
        df = reader.schema(CHANNEL_MESSAGES).format(fmt).options(**opts).load(source)
    if channels:
        df = df.where(F.col("channel").isin(*channels))
    return df
