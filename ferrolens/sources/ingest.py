"""Loading and typing of the raw trip file and of CSV exports.

Trips keep their file order through ``_metadata.row_index`` plus per-file
offsets, so surrogate ids are deterministic, dense and independent of how
the scan is split into tasks; a retried task recomputes the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from ferrolens.functions.text import strip_blank
from ferrolens.operators.joins import BROADCAST_ROW_LIMIT
from ferrolens.sources.schemas import CLUSTERS, TRAJETS, TRIP_FEED

POSITION = "file_position"

# Columns clean_trips types; the job refuses input lacking any of them.
CLEANED_COLUMNS = ("service_start_date", "service_end_date", "is_night_train", "days_of_week")

# Text that is a number; a cast alone also takes suffixes and hexadecimal.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NOT_FINITE = r"^[+-]?(?i:nan|inf|infinity)$"

# Texts read as true by the lenient boolean rule of CSV exports.
TRUE_TEXTS = ("true", "t", "1", "1.0", "yes", "vrai")


def with_file_positions(scan: DataFrame, broadcast_files: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add the 0-based position of each row in file order (files by path).

    ``scan`` must be a direct file scan. The per-file offsets table has one
    row per input file; the file count is known from the listing, so it is
    broadcast only up to ``broadcast_files`` files and joined by a shuffle
    beyond that.
    """
    rows = scan.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
    files = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0))
                           .cast("long").alias("_offset"))
    if len(scan.inputFiles()) <= broadcast_files:
        offsets = F.broadcast(offsets)
    return (rows.join(offsets, "_file")
            .withColumn(POSITION, F.col("_offset") + F.col("_row"))
            .drop("_file", "_row", "_offset"))


def _check_trip_columns(columns: list[str]) -> None:
    allowed = set(TRAJETS.fieldNames())
    unknown = [c for c in columns if c not in allowed]
    if unknown:
        raise ValueError(f"unknown trip column(s): {', '.join(unknown)}")


def read_trip_file(spark: SparkSession, path: str, limit: int | None = None,
                   positions: bool = True, required: Sequence[str] = ()) -> DataFrame:
    """Raw trips by column name, with their file position unless ``positions`` is off.

    Columns absent from the file are NULL, but for the ``required`` ones,
    whose absence fails the read; so does a column outside the trip schema.
    With ``limit`` > 0 only the first rows in file order are kept (a filter
    on the position, not a sort).
    """
    scan = spark.read.parquet(path)
    _check_trip_columns(scan.columns)
    present = set(scan.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"trip file lacks column(s): {', '.join(missing)}")
    bound = [(F.col(f.name).cast(f.dataType) if f.name in present
              else F.lit(None).cast(f.dataType)).alias(f.name) for f in TRIP_FEED.fields]
    if not positions and not limit:
        return scan.select(*bound)
    typed = with_file_positions(scan).select(*bound, POSITION)
    if limit:
        typed = typed.where(F.col(POSITION) < F.lit(int(limit)))
    return typed if positions else typed.drop(POSITION)


def ingest_trips(spark: SparkSession, path: str, limit: int | None = None,
                 required: Sequence[str] = ()) -> DataFrame:
    """The raw trip file as text, bound by name, optionally its first ``limit`` rows."""
    return read_trip_file(spark, path, limit, positions=False, required=required)


def in_file_order(trips: DataFrame) -> DataFrame:
    """Positioned trips sorted by their place in the files, without the position."""
    return trips.orderBy(POSITION).drop(POSITION)


def _service_date(c: Column) -> Column:
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def clean_trips(df: DataFrame) -> DataFrame:
    """Type the trip columns whose text needs rules.

    Dates must be exactly eight digits forming a real date (else NULL); the
    night flag is true only for the text ``true`` in any case (``1`` is
    false, NULL stays NULL); NUL characters leave the weekday mask. Other
    columns are untouched.
    """
    missing = [c for c in CLEANED_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"trip input lacks column(s): {', '.join(missing)}")
    return df.withColumns({
        "service_start_date": _service_date(F.col("service_start_date").cast("string")),
        "service_end_date": _service_date(F.col("service_end_date").cast("string")),
        "is_night_train": F.lower(F.col("is_night_train").cast("string")) == F.lit("true"),
        "days_of_week": F.replace(F.col("days_of_week"), F.lit("\u0000"), F.lit("")),
    })


def number_trips(df: DataFrame, after_id: int = 0) -> DataFrame:
    """Give each row ``id = after_id + position + 1`` and empty commune codes.

    The result has the stored trip columns in schema order.
    """
    numbered = df.withColumn("id", F.lit(int(after_id)) + F.col(POSITION) + F.lit(1))
    return numbered.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in numbered.columns
         else F.lit(None).cast(f.dataType)).alias(f.name) for f in TRAJETS.fields])


def stored_max_id(spark: SparkSession, table: str) -> int:
    """Largest id stored in the trip table at ``table``, 0 when it is empty or absent."""
    try:
        stored = spark.read.parquet(table)
    except Exception as exc:  # an absent table reads as empty
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return 0
        raise
    value = stored.agg(F.max("id")).first()[0]
    return int(value or 0)


def append_trips(spark: SparkSession, batch: DataFrame, table: str) -> DataFrame:
    """Append a cleaned, positioned trip batch to the trip table at ``table``.

    Ids continue from the stored maximum; a cleared table restarts at 1.
    Returns the appended rows as stored.
    """
    start = stored_max_id(spark, table)
    number_trips(batch, start).write.mode("append").parquet(table)
    return spark.read.parquet(table).where(F.col("id") > F.lit(start))


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), value))


def _typed(v: Column, name: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        return F.when(v.isNotNull(), F.lower(v).isin(*TRUE_TEXTS))
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        num = F.when(v.rlike(DECIMAL), v.try_cast("decimal(38,18)"))  # exact, unlike a double
        return (F.when(v.isNull(), F.lit(None))
                .when(num.isNull(), _fail(f"unreadable integer in {name}: ", v))
                .otherwise(num.cast(dtype)))
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        num = F.when(v.rlike(DECIMAL) | v.rlike(NOT_FINITE), v.try_cast("double"))
        return (F.when(v.isNull(), F.lit(None))
                .when(num.isNull(), _fail(f"unreadable number in {name}: ", v))
                .otherwise(num.cast(dtype)))
    if isinstance(dtype, T.DateType):
        day = F.coalesce(F.when(v.rlike("^[0-9]{8}$"), F.try_to_date(v, "yyyyMMdd")),
                         F.when(v.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                                F.try_to_date(v, "yyyy-MM-dd")))
        return (F.when(v.isNull(), F.lit(None))
                .when(day.isNull(), _fail(f"unreadable date in {name}: ", v))
                .otherwise(day))
    return v.cast(dtype)


def conform_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Type a table of text by ``schema`` with lenient CSV rules.

    Values are stripped of surrounding white space and empty becomes NULL.
    Booleans are true for true/t/1/1.0/yes/vrai in any case and false for
    any other text; integers are read as numbers and truncated toward zero;
    dates are YYYYMMDD or YYYY-MM-DD. An unreadable number or date fails the
    job. Columns bind by name: unknown ones are dropped, absent ones NULL.
    """
    present = set(df.columns)
    # Stripped in a step of its own: the rules name a value several times, and would strip it each time.
    stripped = df.select(*[strip_blank(F.col(f.name).cast("string")).alias(f.name)
                           for f in schema.fields if f.name in present])
    return stripped.select(*[
        (_typed(F.col(f.name), f.name, f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A UTF-8 CSV file with a header, every column read as text; quoted fields may hold line breaks."""
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("inferSchema", False).option("encoding", "UTF-8").csv(path))


def type_clusters(text: DataFrame) -> DataFrame:
    """The cluster export typed into the clusters table; citycode starts NULL."""
    return conform_types(text, CLUSTERS).withColumn("citycode", F.lit(None).cast("string"))
