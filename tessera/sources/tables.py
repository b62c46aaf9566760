"""Reading and writing named tables kept as Parquet under one folder.

A *source folder* holds one ``<name>.parquet`` per table. Jobs take the folder as an
argument and resolve table names through :class:`TableSource`, so the same job runs on a
laptop sample or on a cluster path.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException, UnknownException
from pyspark.sql import Column, DataFrame, SparkSession


# What Spark raises for a path that does not exist or whose files are not of the format.
UNREADABLE = (AnalysisException, SparkRuntimeException, UnknownException, Py4JJavaError)


class MissingTableError(LookupError):
    """Raised when a required input table cannot be found or read."""


class TableSource:
    """Resolves short table names to DataFrames under one folder.

    Tables are read lazily and once per name. A missing required table raises
    :class:`MissingTableError`; an optional one yields ``None``.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def candidates(self, name: str) -> list[str]:
        """Where a table may live: ``<name>.<format>`` (file or folder), else ``<name>``."""
        return [f"{self.root}/{name}.{self.fmt}", f"{self.root}/{name}"]

    def path(self, name: str) -> str:
        """The first candidate location that Spark can read (the first one if none can)."""
        for candidate in self.candidates(name):
            try:
                self.spark.read.format(self.fmt).load(candidate).schema
                return candidate
            except UNREADABLE:
                continue
        return self.candidates(name)[0]

    def table(self, name: str, required: bool = True) -> DataFrame | None:
        if name not in self._cache:
            for candidate in self.candidates(name):
                try:
                    self._cache[name] = self.spark.read.format(self.fmt).load(candidate)
                    break
                except UNREADABLE:
                    continue
            else:
                if required:
                    raise MissingTableError(f"table {name!r} not found under {self.root}")
                return None
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)


def read_table(spark: SparkSession, root: str, name: str, required: bool = True,
               fmt: str = "parquet") -> DataFrame | None:
    """Scan one named table under ``root``; raise (or return None) when it is missing."""
    return TableSource(spark, root, fmt).table(name, required)


def overwrite_table(df: DataFrame, target: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> None:
    """Replace the data and schema at ``target``. Reruns give the same table."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)


def append_table(df: DataFrame, target: str, columns: list[str], fmt: str = "parquet") -> None:
    """Append rows to ``target``, null-padding any of ``columns`` the rows lack."""
    from pyspark.sql import functions as F

    have = set(df.columns)
    padded = df.select([F.col(f"`{c}`") if c in have else F.lit(None).cast("string").alias(c)
                        for c in columns])
    padded.write.mode("append").format(fmt).save(target)


def _csv_field(c: Column, dtype) -> Column:
    """One CSV field: null is empty, text is quoted when empty or holding , " CR or LF."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import DateType, StringType

    if isinstance(dtype, StringType):
        quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(c.isNull(), F.lit("")).when((c == "") | c.rlike('[,"\r\n]'), quoted).otherwise(c)
    text = F.date_format(c, "yyyy-MM-dd") if isinstance(dtype, DateType) else c.cast("string")
    return F.coalesce(text, F.lit(""))


def export_csv(df: DataFrame, target: str) -> None:
    """Write UTF-8 comma-separated part files, each with one header row and CRLF line ends.

    Fields holding commas, quotes or line breaks are quoted (quotes doubled), an empty
    string is written as "" and a null as nothing, so reading back gives the same rows.
    Lines are formatted by Spark expressions and written by the text writer, which keeps
    line breaks inside values untouched (the CSV writer would rewrite them). The first row
    of every partition — position 0 in the low bits of ``monotonically_increasing_id`` —
    carries the header line, so each part file starts with it. The folder is replaced on a
    rerun.
    """
    from pyspark.sql import functions as F

    header = ",".join('"' + n.replace('"', '""') + '"' if any(ch in n for ch in ',"\r\n') or n == "" else n
                      for n in df.columns)
    fields = [_csv_field(F.col("`" + f.name.replace("`", "``") + "`"), f.dataType) for f in df.schema.fields]
    line = F.concat_ws(",", *fields)
    first_in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = df.select(F.when(first_in_partition, F.concat(F.lit(header + "\r\n"), line)).otherwise(line)
                      .alias("value"))
    # without any row, one part file holds the header alone
    top = df.sparkSession.range(1).select(F.lit(header).alias("value"))
    lines = lines.unionByName(top.join(df.select(F.lit(1).alias("__row")).limit(1), F.lit(True), "left_anti"))
    lines.write.mode("overwrite").option("lineSep", "\r\n").option("encoding", "UTF-8").text(target)


def read_csv_export(spark: SparkSession, target: str, schema) -> DataFrame:
    """Read a folder written by :func:`export_csv` back with its schema.

    An unquoted empty field is null and a quoted empty field is the empty string; the null
    marker is set to a character that never occurs so that the two stay apart.
    """
    return (spark.read.schema(schema)
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .option("header", True)
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"')
            .option("lineSep", "\r\n")
            .option("dateFormat", "yyyy-MM-dd")
            .csv(target))
