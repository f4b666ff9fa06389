"""Read and write Parquet tables stored in a data folder as ``<name>.parquet``, each either a file or a folder."""

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.files import Folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a batch DataFrame."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a file stream, oldest files first, including files added later."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, data_dir).is_folder(f"{name}.parquet"):
        return reader.parquet(f"{data_dir}/{name}.parquet")
    # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
    return reader.parquet(f"{data_dir}/{name}[.]parquet")


def replace_table(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Overwrite an entire Parquet folder and read the result back."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
