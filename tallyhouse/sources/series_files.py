"""Read and write indicator series as (date, value) CSV with a header, one file or directory per series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.lake import CSV_OPTIONS, Lake

# The series ID comes from the partition directory (series_id=UNRATE/part-0.csv), or else the file name (UNRATE.csv).
_FOLDER_NAME_PATTERN = r"/series_id=([^/]+)/[^/]+$"
_FILE_NAME_PATTERN = r"([^/]+)\.csv$"


def write_series(observations: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the stored series and read them back. Each series has one row per date, so it fits in one file."""
    path = f"{lake.root}/macro_observations"
    (
        observations.select("series_id", "obs_date", "obs_value")
        .repartition("series_id")
        .sortWithinPartitions("series_id", "obs_date")
        .write.mode("overwrite")
        .options(**CSV_OPTIONS, partitionOverwriteMode="static")
        .partitionBy("series_id")
        .csv(path)
    )
    return read_series(lake.spark, path)


def read_series(spark: SparkSession, path: str) -> DataFrame:
    """Read stored series as observations. Columns are matched by position, ignoring header names."""
    raw_df = spark.read.csv(
        path,
        schema="obs_date date, obs_value double",
        header=True,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
    file_path = F.col("_metadata.file_path")
    series_id = F.coalesce(
        F.nullif(F.regexp_extract(file_path, _FOLDER_NAME_PATTERN, 1), F.lit("")),
        F.regexp_extract(file_path, _FILE_NAME_PATTERN, 1),
    )
    return raw_df.select(series_id.alias("series_id"), "obs_date", "obs_value")
