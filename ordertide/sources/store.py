"""Tables in a database of Spark's catalog, with replace and append.

A table's rows are written with ``saveAsTable`` under a name of their own, and
a view with the table's name then shows them.  So readers see the old rows or
the new ones, a failed write changes nothing, and a table may be replaced by a
query over itself.  Earlier rows stay for those who still read them, except
where a job that replaces a table over and over says how many to keep.
"""

from __future__ import annotations

import threading
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Random keys make up most of the tables, and take half the space that they do with snappy.
COMPRESSION = "zstd"


class MissingTable(LookupError):
    """The database has no such table."""


class Built(NamedTuple):
    """Rows written for a table that does not show them yet."""

    rows_in: str
    columns: list[str]
    count: int


def session_work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint folder, when one was set on it).  When neither is set and the
    session runs in local mode, a private folder under the system temporary
    directory is made and registered as the checkpoint folder, as tests
    need; on a cluster that is an error, since executors could not reach
    it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        root = tempfile.mkdtemp(prefix="ordertide-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _quoted(*names: str) -> str:
    return ".".join(f"`{n.replace('`', '``')}`" for n in names)


class TableStore:
    """The tables of ``database``, which is made if it does not exist: in the
    session's warehouse, or under ``location``."""

    #: The view's property that names the table behind it.
    ROWS = "ordertide.rows"

    def __init__(self, spark: SparkSession, database: str, location: str | None = None) -> None:
        self.spark = spark
        self.database = database
        where = " LOCATION '{}'".format(location.replace("'", "\\'")) if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}{where}")
        self._own: dict[str, list[str]] = {}
        self._appending = threading.Lock()

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "TableStore":
        """A new, empty database under the session's shared work folder."""
        name = f"ordertide_{label.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
        return cls(spark, name, f"{session_work_root(spark)}/{name}")

    @property
    def root(self) -> str:
        """The folder that holds the tables' files."""
        return self.spark.catalog.getDatabase(self.database).locationUri.rstrip("/")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(_quoted(self.database, name))

    def _rows_of(self, name: str) -> str:
        if not self.exists(name):
            raise MissingTable(name)
        return self.spark.sql(f"SHOW TBLPROPERTIES {_quoted(self.database, name)} ('{self.ROWS}')").first()["value"]

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """The table's current rows; only ``columns`` if given (pruned at the
        scan)."""
        # Streams append from sessions of their own, which this one must notice.
        self.spark.catalog.refreshTable(_quoted(self.database, self._rows_of(name)))
        df = self.spark.table(_quoted(self.database, name))
        return df.select(*columns) if columns else df

    def schema(self, name: str) -> T.StructType:
        return self.read(name).schema

    def count(self, name: str) -> int:
        return self.read(name).count()

    @property
    def buckets(self) -> int:
        """Buckets of a table written in buckets: as many as shuffles have partitions."""
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def build(self, df: DataFrame, name: str, partition_by: list[str] | None = None, bucket_by: str | None = None) -> Built:
        """Write ``df`` for table ``name``, which shows it once it is published.
        With ``bucket_by``, joins and groups by that column need not shuffle the
        table again; rows of one bucket should be in one partition of ``df``, as
        each partition writes a file for every bucket it has rows of."""
        rows = f"{name}__{uuid.uuid4().hex[:12]}"
        written = Observation()
        writer = df.observe(written, F.count(F.lit(1)).alias("rows")).write.format("parquet").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            writer = writer.bucketBy(self.buckets, bucket_by)
        writer.saveAsTable(_quoted(self.database, rows))
        self._own.setdefault(name, []).append(rows)
        return Built(rows, df.columns, int(written.get["rows"]))

    def read_built(self, built: Built) -> DataFrame:
        return self.spark.table(_quoted(self.database, built.rows_in)).select(*map(_quoted, built.columns))

    def discard(self, *built: Built) -> None:
        """Drop rows that were built but not published."""
        for b in built:
            self.spark.sql(f"DROP TABLE {_quoted(self.database, b.rows_in)}")
            for own in self._own.values():
                if b.rows_in in own:
                    own.remove(b.rows_in)

    def publish(self, built: Built, name: str) -> None:
        # Folders of a partitioned table put their columns last; the view keeps the order.
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {_quoted(self.database, name)} TBLPROPERTIES ('{self.ROWS}' = '{built.rows_in}') "
            f"AS SELECT {', '.join(map(_quoted, built.columns))} FROM {_quoted(self.database, built.rows_in)}"
        )

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None, keep: int | None = None, bucket_by: str | None = None) -> int:
        """Replace the table, schema included, with ``df``; returns the rows
        written.  ``df`` may read the table itself.  With ``partition_by``,
        rows are laid out in folders by those columns; for ``bucket_by`` see
        :meth:`build`.  With ``keep``, only the last so many versions that this
        object wrote stay."""
        built = self.build(df, name, partition_by, bucket_by)
        self.publish(built, name)
        if keep:
            self.forget_earlier(name, keep)
        return built.count

    def earlier(self, name: str) -> list[str]:
        """Tables of the database that hold earlier rows of table ``name``."""
        now, start = self._rows_of(name), f"{name}__".lower()
        return [t.name for t in self.spark.catalog.listTables(_quoted(self.database)) if t.name.lower().startswith(start) and t.name.lower() != now.lower()]

    def forget_earlier(self, name: str, keep: int = 1) -> None:
        """Drop the versions of the table that this object wrote, but for the
        one that the table shows and the last ``keep`` - 1 others."""
        shown = self._rows_of(name)
        own = [rows for rows in self._own.get(name, []) if rows != shown]
        gone = own[: max(len(own) - keep + 1, 0)]
        for rows in gone:
            self.spark.sql(f"DROP TABLE {_quoted(self.database, rows)}")
        self._own[name] = [rows for rows in self._own.get(name, []) if rows not in gone]

    def append(self, df: DataFrame, name: str) -> int:
        """Append ``df`` by column name, cast to the table's types; creates
        the table if it does not exist.  Returns the rows appended.  Appends
        of one store take turns."""
        with self._appending:
            if not self.exists(name):
                return self.replace(df, name)
            rows = _quoted(self.database, self._rows_of(name))
            target = self.spark.table(rows).schema
            if extra := set(df.columns) - set(target.names):
                raise ValueError(f"columns not in {name}: {sorted(extra)}")
            aligned = df.select(*((F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in target.fields))
            written = Observation()
            aligned.observe(written, F.count(F.lit(1)).alias("rows")).write.insertInto(rows)
            return int(written.get["rows"])
