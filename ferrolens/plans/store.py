"""A versioned table store with a commit catalog.

Every write goes to a fresh version folder; a version becomes visible only
when a catalog entry naming it is written, after the data is complete. Readers
take the latest committed version, so they never see a partly written table,
and an interrupted job leaves an uncommitted folder that the next run
ignores. Nothing is ever deleted or overwritten in place.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

CATALOG_SCHEMA = ("kind string, name string, path string, nb_lignes long, run string, "
                  "committed_at timestamp")


def new_version() -> str:
    """A sortable, unique version label."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Tables and summaries under one root folder, committed through a catalog."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog_path = f"{self.root}/catalog"

    def catalog(self) -> DataFrame:
        """All committed entries (empty when nothing was committed)."""
        try:
            return (self.spark.read.schema(CATALOG_SCHEMA).option("recursiveFileLookup", "true")
                    .parquet(self.catalog_path))
        except AnalysisException:
            return self.spark.createDataFrame([], CATALOG_SCHEMA)

    def latest(self, kind: str) -> dict[str, tuple[str, int]]:
        """Latest committed ``path, nb_lignes`` per name of one kind.

        The catalog holds a few rows per run, so it is read to the driver.
        """
        rows = (self.catalog().where(F.col("kind") == F.lit(kind))
                .groupBy("name").agg(F.max_by(F.struct("path", "nb_lignes"), "path").alias("l"))
                .select("name", "l.path", "l.nb_lignes").collect())
        return {r["name"]: (r["path"], int(r["nb_lignes"])) for r in rows}

    def read(self, kind: str, name: str) -> DataFrame:
        """The latest committed version of one table."""
        found = self.latest(kind).get(name)
        if found is None:
            raise KeyError(f"no committed {kind} named {name} in {self.root}")
        return self.spark.read.parquet(found[0])

    def write(self, kind: str, name: str, df: DataFrame, run: str) -> tuple[str, int]:
        """Write a new, not yet visible, version; returns its path and row count."""
        path = f"{self.root}/{kind}/{name}/{run}"
        df.write.mode("errorifexists").parquet(path)
        return path, self.spark.read.parquet(path).count()

    def commit(self, entries: list[tuple[str, str, str, int]], run: str) -> None:
        """Make versions visible: one new catalog file holding all ``entries``.

        Every commit writes its own folder, so concurrent commits never share
        an output directory.
        """
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(kind, name, path, int(n), run, now) for kind, name, path, n in entries]
        (self.spark.createDataFrame(rows, CATALOG_SCHEMA).coalesce(1)
         .write.mode("errorifexists").parquet(f"{self.catalog_path}/{new_version()}"))
