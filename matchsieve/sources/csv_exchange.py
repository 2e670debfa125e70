"""CSV export and import, for pipeline steps and tools that exchange tables as text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchsieve.errors import MissingTableError, UnusableInputError
from matchsieve.sources.files import FileSystemClient

# RFC 4180 quoting, preserving whitespace and line breaks inside values.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV is not splittable (one task reads each file), so cap the file size.
_ROWS_PER_FILE = 250_000

# Export expression for each data type. Empty strings and NaN are both written as null.
_EXPORT_EXPRS_BY_TYPE = {
    "string": "if({0} = '', NULL, {0})",
    "double": "nanvl({0}, NULL)",
    **dict.fromkeys(("array", "map", "struct"), "to_json({0})"),
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV files with headers, refusing to overwrite anything but an earlier export."""
    if _contains_non_spark_files(FileSystemClient(df.sparkSession), path):
        raise UnusableInputError(f"{path} is no earlier export, so it is not replaced")
    columns = [
        f"{_EXPORT_EXPRS_BY_TYPE.get(field.dataType.typeName(), '{0}')} AS {{0}}".format(
            f"`{field.name}`"
        )
        for field in df.schema
    ]
    writer = df.selectExpr(*columns).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, failing on any header or value that does not match `schema`."""
    if not FileSystemClient(spark).exists(path):
        raise MissingTableError(f"No CSV export found at {path}")
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def _contains_non_spark_files(fs: FileSystemClient, path: str) -> bool:
    """Check whether `path` contains anything but output of a completed or interrupted Spark job."""
    if fs.exists(f"{path}/_SUCCESS"):
        return False
    return not all(name.startswith(("part-", "_temporary")) for name in fs.names(path))
