"""Reader for client-delivered JSON Lines files, partitioned by day as `arrival_date=YYYY-MM-DD`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playmart.functions.text import parse_json_object


def read_json_lines(
    spark: SparkSession, folder: str, fields: Sequence[str]
) -> DataFrame:
    """Read one row per line, with top-level `fields` as strings plus the raw line and source file for lineage.

    Lines that are not exactly one JSON object are retained with `is_malformed` set and null fields.
    """
    lines = spark.read.schema("value string").text(folder)
    # Partition discovery cannot infer the column when there are no input files.
    arrival_date = col("arrival_date") if "arrival_date" in lines.columns else lit(None)
    parsed = lines.select(
        parse_json_object("value", dict.fromkeys(fields, "string")).alias("fields"),
        col("value").alias("raw_payload"),
        col("_metadata.file_path").alias("source_file"),
        arrival_date.cast("date").alias("arrival_date"),
    )
    return parsed.selectExpr(
        "fields.*",
        "fields IS NULL AS is_malformed",
        "raw_payload",
        "source_file",
        "arrival_date",
    )
