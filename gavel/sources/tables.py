"""Reading the stored tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table (Parquet) read with its declared schema, never inferred."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream of new Parquet files, with its declared schema.

    Files of ``data_dir`` whose name matches ``file_glob`` are read as they
    appear; by default ``<name>.parquet``, be it one file or a folder of files.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        return reader.option("pathGlobFilter", file_glob).parquet(data_dir)
    # Only a pattern may stand for a file as well as for a folder.
    return reader.parquet(f"{table_path(data_dir, name)[:-1]}[t]")


def read_snapshots(spark: SparkSession, data_dir: str, streaming: bool = False,
                   name: str = "auction_snapshots") -> DataFrame:
    """Archived pages (auction or listing snapshots), as a table or as a stream of new files."""
    return read_stream(spark, data_dir, name) if streaming else read_table(spark, data_dir, name)
