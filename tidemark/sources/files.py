"""Landed file sources: CSV, Avro and Parquet directories.

CSV landings are read with every column as text and typed afterwards by the
dataset's standardisation, so one bad value makes one NULL instead of turning
the whole column into text. Inference stays available for exploration.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Avro ships as an optional Spark module; the class name works where the short
# name is not registered.
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def text_schema(columns: list[str]) -> StructType:
    """A schema that reads every listed column as text."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_csv(
    spark: SparkSession,
    path: str,
    columns: list[str] | None = None,
    infer: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read a directory of CSV files with a header line.

    With ``columns`` every column is text and found by its name in the header,
    wherever it stands; a missing one fails the read, and so does a file whose
    header differs from the first one's. With ``infer`` Spark samples the data to
    pick types (one extra pass over the files). Padding is kept either way:
    trimming is the cleaning step's job. Quoted values may hold line breaks only
    with ``multi_line``, which reads each file in one task.
    """
    reader = (
        spark.read.option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .option("multiLine", str(multi_line).lower())
    )
    if columns is not None:
        header = reader.csv(path).columns
        return reader.schema(text_schema(header)).option("enforceSchema", "false").csv(path).select(*columns)
    if infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of Avro files with the schema embedded in them."""
    last_error: Exception | None = None
    for fmt in AVRO_FORMATS:
        try:
            return spark.read.format(fmt).load(path)
        except Exception as err:  # the short name is missing without spark-avro
            last_error = err
    raise RuntimeError(f"no Avro reader is available: {last_error}")


@dataclass(frozen=True)
class FileSource:
    """Where and how a landed dataset lies.

    ``format`` is 'csv' (read as text with ``columns``), 'avro' or 'parquet'
    (embedded schema). ``options`` pass through to the reader.
    """

    path: str
    format: str = "parquet"
    columns: tuple[str, ...] | None = None
    options: dict[str, str] = field(default_factory=dict)


def read_source(spark: SparkSession, source: FileSource) -> DataFrame:
    """Read a landed dataset as it is, without cleaning."""
    if source.format == "csv":
        df = read_csv(spark, source.path, list(source.columns) if source.columns else None)
    elif source.format == "avro":
        df = read_avro(spark, source.path)
    else:
        df = spark.read.options(**source.options).format(source.format).load(source.path)
    if source.columns and source.format != "csv":
        df = df.select(*source.columns)
    return df


def describe(df: DataFrame, dataset: str) -> DataFrame:
    """The schema of a frame as rows: dataset, 1-based position, column name, type.

    Built from the schema on the driver; it holds one row per column and reads
    no data.
    """
    spark = df.sparkSession
    rows = [
        (dataset, i + 1, f.name, f.dataType.simpleString())
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "dataset string, position int, column_name string, data_type string"
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of a source, values untouched (the limit is the feature)."""
    return df.limit(n)
