"""Read and write a run's outputs: Parquet tables, JSON reports, CSV exports and append-only logs."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from permitlake.feeds import FEEDS, Feeds
from permitlake.storage.filesystem import Folder, escape_glob

# RFC 4180 quoting, with values kept exactly as they are and nulls as empty fields.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FORMAT_SETTING = "parquet.writer.version"


def make_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that overwrites all partitions and writes a _SUCCESS marker, regardless of session defaults."""
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )
    return writer.partitionBy(*partition_by) if partition_by else writer


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a Parquet table, using Zstandard and format v2 unless the session configures otherwise.

    Snappy cannot compress hex digests, and v2's delta encoding stores increasing numbers very compactly.
    """
    conf = df.sparkSession.conf
    codec = conf.get("spark.sql.parquet.compression.codec", "zstd")
    version = conf.get(
        _FORMAT_SETTING, conf.get(f"spark.hadoop.{_FORMAT_SETTING}", "v2")
    )
    make_overwrite_writer(df, partition_by).option(_FORMAT_SETTING, version).parquet(
        path, compression=codec
    )


class Warehouse:
    """Outputs under one root, each named by its relative path, such as 'silver/classes'."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the output was fully written, based on its _SUCCESS marker."""
        return Folder(self.spark, self.path(name)).has("_SUCCESS")

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table, even if `df` is empty, and read it back."""
        replace_table(df, self.path(name), partition_by)
        self._schemas[name] = df.schema
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(escape_glob(self.path(name)))

    def read_layer(self, layer: str) -> Feeds:
        """Read the three feed tables of the 'bronze', 'quarantine' or 'silver' layer."""
        return Feeds(*(self.read(f"{layer}/{spec.name}") for spec in FEEDS))

    def write_json(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a report with one JSON document per row, and read it back."""
        make_overwrite_writer(df, partition_by).json(
            self.path(name), ignoreNullFields=False
        )
        return self.read_json(name, df.schema).select(*df.columns)

    def read_json(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.json(
            escape_glob(self.path(name)), schema=schema, mode="FAILFAST"
        )

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an export with CSV part files that each have a header, and read it back."""
        make_overwrite_writer(df).options(**_CSV_DIALECT).csv(
            self.path(name), emptyValue=""
        )
        return self.read_csv(name, df.schema)

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        reader = self.spark.read.options(**_CSV_DIALECT, enforceSchema=False)
        return reader.csv(
            escape_glob(self.path(name)), schema=schema, multiLine=True, mode="FAILFAST"
        )

    def append_log(self, name: str, entry_id: str, df: DataFrame) -> None:
        """Append records to a JSON Lines log. Each entry overwrites its own directory, so retries are idempotent."""
        make_overwrite_writer(df).json(
            f"{self.path(name)}/entry-{quote(entry_id, safe='')}",
            ignoreNullFields=False,
        )

    def read_log(self, name: str, schema: StructType | str) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", "true")
        return reader.json(escape_glob(self.path(name)), schema=schema, mode="FAILFAST")
