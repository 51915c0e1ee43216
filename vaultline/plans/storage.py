"""Storage: catalog tables, clustered and date-partitioned layouts, exports.

Tables are external Parquet tables in a per-run database.  Recreating a table
points it at a fresh folder instead of deleting the old one, so a reader of the
previous version is never cut off and nothing is removed that this run did not
make.  Tables replaced as a whole are views of their latest version.  Folders this process created are remembered; only those may be
overwritten in place.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.calendar import calendar_bucket, timestamp_to_date
from vaultline.session import new_workspace

_MADE_HERE: set[str] = set()
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _claim(path: str) -> None:
    _MADE_HERE.add(path.rstrip("/"))


def _write_mode(path: str) -> str:
    """Overwrite only a folder this process made; otherwise refuse to clobber."""
    return "overwrite" if path.rstrip("/") in _MADE_HERE else "errorifexists"


def default_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class Warehouse:
    """A database of external Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"vaultline_{uuid.uuid4().hex[:12]}"
        self._saved: set[str] = set()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_catalog'")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Warehouse":
        return cls(spark, new_workspace(spark, name))

    def name(self, table: str) -> str:
        if not _NAME.match(table):
            raise ValueError(f"bad table name {table!r}")
        return f"{self.database}.{table}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def recreate(
        self,
        table: str,
        schema: str,
        partition_by: tuple[str, ...] = (),
        bucket_by: tuple[str, ...] = (),
        sort_by: tuple[str, ...] = (),
        buckets: int | None = None,
    ) -> str:
        """Drop ``table`` if present and create it empty at a fresh location."""
        q = self.name(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {q}")
        self._create(q, self.path(table, uuid.uuid4().hex[:12]), schema, partition_by, bucket_by, sort_by, buckets)
        return q

    def _create(self, q, location, schema, partition_by, bucket_by, sort_by, buckets) -> None:
        ddl = f"CREATE TABLE {q} ({schema}) USING parquet"
        if partition_by:
            ddl += f" PARTITIONED BY ({', '.join(partition_by)})"
        if bucket_by:
            n = buckets or default_buckets(self.spark)
            ddl += f" CLUSTERED BY ({', '.join(bucket_by)})"
            if sort_by:
                ddl += f" SORTED BY ({', '.join(sort_by)})"
            ddl += f" INTO {n} BUCKETS"
        ddl += f" LOCATION '{location}'"
        self.spark.sql(ddl)
        _claim(location)

    def save(self, table: str, df: DataFrame) -> None:
        """Store rows as a new table whose files belong to the catalog."""
        df.write.saveAsTable(self.name(table))
        self._saved.add(table)

    def clear(self, table: str, schema: str) -> int:
        """Create ``table`` empty in place of the one there was; returns the rows that one held.

        A table that this object stored is dropped with its files.  Any other,
        such as one of an earlier session, isn't ours to delete: it keeps its
        rows under the name ``<table>_before_<number>``.
        """
        q, held = self.name(table), 0
        if self.spark.catalog.tableExists(q):
            held = self.table(table).count()
            if table in self._saved:
                self.spark.sql(f"DROP TABLE {q}")
            else:
                self.spark.sql(f"ALTER TABLE {q} RENAME TO {q}_before_{uuid.uuid4().hex[:12]}")
        self.spark.sql(f"CREATE TABLE {q} ({schema}) USING parquet")
        self._saved.add(table)
        return held

    def columns(self, table: str) -> list[str]:
        return self.spark.table(self.name(table)).columns

    def insert(self, table: str, df: DataFrame, overwrite: bool = False) -> None:
        """Append (or replace) rows, binding columns by name, laid out for the table.

        Bucketed tables get one shuffle on the bucket columns into exactly as
        many partitions as buckets, so each task writes one file per bucket;
        partitioned tables are range-partitioned on the partition columns and
        the next two columns, so each task writes a contiguous run of
        partitions and an oversized partition is split across tasks.
        """
        self._insert(self.name(table), df, overwrite)

    def _insert(self, q: str, df: DataFrame, overwrite: bool = False) -> None:
        meta = self.spark.sql(f"DESCRIBE TABLE EXTENDED {q}").collect()
        info = {r["col_name"]: r["data_type"] for r in meta}
        rows = df.select(*self.spark.table(q).columns)
        bucket_cols = _parse_cols(info.get("Bucket Columns"))
        part_cols = _partition_cols(meta)
        if bucket_cols:
            rows = rows.repartition(int(info["Num Buckets"]), *bucket_cols)
        elif part_cols:
            rows = spread_by_range(rows, part_cols, [c for c in rows.columns if c not in part_cols][:2])
        writer = rows.write
        if overwrite:
            writer = writer.option("partitionOverwriteMode", "static")
        writer.insertInto(q, overwrite=overwrite)

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def publish(
        self,
        table: str,
        df: DataFrame,
        schema: str,
        validate,
        partition_by: tuple[str, ...] = (),
        bucket_by: tuple[str, ...] = (),
        sort_by: tuple[str, ...] = (),
        buckets: int | None = None,
    ) -> DataFrame:
        """Write rows once, check what was written, then let ``table`` show them.

        Every version is a table of its own, and ``table`` is a view of the
        latest.  ``validate`` gets the new version (so checks read only the
        columns they need from the written files, instead of recomputing the
        rows) and raises to refuse it.  Replacing the view is one catalog
        change: readers find the old rows or the new ones at any moment, also
        if the job stops half-way.
        """
        versions = f"{self.database}_versions"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {versions} LOCATION '{self.root}/_versions'")
        view, run = self.name(table), uuid.uuid4().hex[:12]
        version = f"{versions}.{table}_{run}"
        self._create(version, self.path(table, run), schema, partition_by, bucket_by, sort_by, buckets)
        self._insert(version, df)
        try:
            validate(self.spark.table(version))
        except Exception:
            self.spark.sql(f"DROP TABLE IF EXISTS {version}")
            raise
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {version}")
        return self.table(table)


def spread_by_range(df: DataFrame, part_cols: list[str], within: list[str]) -> DataFrame:
    """Lay rows out for a partitioned write: contiguous, balanced ranges per task.

    Range partitioning on the partition columns and then ``within`` (e.g. the
    timestamp) gives each task a contiguous run of partition values, so a
    write produces about one file per partition value plus one per task, and
    a partition value holding a large share of the rows is split across
    several tasks instead of landing on one.  The task count is fixed (the
    session's shuffle partitions), so adaptive execution does not fold a
    small write into a single task.
    """
    parts = default_buckets(df.sparkSession)
    return df.repartitionByRange(parts, *part_cols, *within)


def _parse_cols(text: str | None) -> list[str]:
    if not text:
        return []
    return [c.strip().strip("`") for c in text.strip("[]").split(",") if c.strip()]


def _partition_cols(meta) -> list[str]:
    cols, inside = [], False
    for r in meta:
        name = r["col_name"]
        if name == "# Partition Information":
            inside = True
            continue
        if inside:
            if not name or name.startswith("#"):
                if cols:
                    break
                continue
            cols.append(name)
    return cols


STAGING_SCHEMA = "group_id BIGINT, user_id BIGINT, user_id_from BIGINT, event STRING, datetime TIMESTAMP_NTZ"
STAGING_COLUMNS = ("group_id", "user_id", "user_id_from", "event", "datetime")
STAGING_TYPES = {"group_id": "bigint", "user_id": "bigint", "user_id_from": "bigint", "event": "string", "datetime": "timestamp_ntz"}


def validate_batch(df: DataFrame, types: dict[str, str] = STAGING_TYPES) -> None:
    """Raise before anything is written if a column is missing or of another type."""
    have = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = [f"{c}: expected {t}, found {have.get(c, 'nothing')}" for c, t in types.items() if have.get(c) != t]
    if problems:
        raise ValueError("batch does not fit staging: " + "; ".join(problems))


def staging_refresh(
    wh: Warehouse, batch: DataFrame, table: str = "group_log", as_of: dt.date | None = None
) -> DataFrame:
    """Replace every staging row with ``batch``.

    The batch's columns and types are checked first, so a bad batch leaves
    staging untouched.  The new rows are written to a fresh location and
    staging then shows them in one step (see ``Warehouse.publish``), so no
    partition of the old contents survives.

    Staging is partitioned by calendar period: recent days get a partition each,
    days at least 3 months old share their month's and days 2 or more years old
    their year's, so old data doesn't fragment into thousands of small folders.
    Periods are aged relative to ``as_of`` (default: today).
    """
    validate_batch(batch)
    rows = batch.select(*STAGING_COLUMNS).withColumn("event_date", timestamp_to_date("datetime"))
    rows = rows.withColumn("period", calendar_bucket("event_date", as_of or dt.date.today()))
    schema = STAGING_SCHEMA + ", event_date DATE, period DATE"
    wh.publish(table, rows, schema, lambda written: None, partition_by=("period",))
    return wh.table(table).select(*STAGING_COLUMNS)


def append_select(wh: Warehouse, df: DataFrame, table: str) -> None:
    """Append a query result through the target's named columns (never by position)."""
    wh.insert(table, df)


def write_clustered(
    wh: Warehouse, df: DataFrame, table: str, keys: tuple[str, ...], sort: tuple[str, ...], buckets: int | None = None
) -> DataFrame:
    """Store rows bucketed on ``keys`` and sorted by ``sort`` inside each bucket.

    The bucket layout is recorded in the catalog, so a later join of two such
    tables on the same keys with the same bucket count needs no shuffle.
    """
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    wh.recreate(table, schema, bucket_by=keys, sort_by=sort, buckets=buckets)
    wh.insert(table, df)
    return wh.table(table)


def write_group_day_layout(wh: Warehouse, log: DataFrame, table: str, files: int = 64, bands: int = 8) -> DataFrame:
    """Store rows so that filters on group and on time each read few of the table's files.

    Groups are cut into bands of about equal size, and each band into files by
    day.  Days run forwards in one band and backwards in the next, so a file
    that lies in two bands still holds neighbouring days.  A group with many
    rows gets more files, and writing again replaces the table in one step.
    """
    shares = [i / bands for i in range(1, bands)]
    borders = sorted(set(log.agg(F.percentile_approx("group_id", shares)).first()[0] or ()))
    band = sum((F.coalesce(F.col("group_id") > b, F.lit(False)).cast("int") for b in borders), F.lit(0))
    day = F.datediff(timestamp_to_date("datetime"), F.lit(dt.date(1970, 1, 1)))
    order = (band, F.when(band % 2 == 0, day).otherwise(-day), "group_id", "user_id", "datetime")
    rows = log.select(*STAGING_COLUMNS).repartitionByRange(files, *order).sortWithinPartitions("group_id", "datetime")
    return wh.publish(table, rows, STAGING_SCHEMA, lambda written: None)


def file_ranges(stored: DataFrame) -> DataFrame:
    """One row per file of a stored log: its number of rows, and the groups and days it reaches over."""
    day = timestamp_to_date("datetime")
    files = stored.groupBy(F.input_file_name().alias("file")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("group_id").alias("min_group_id"),
        F.max("group_id").alias("max_group_id"),
        F.min(day).alias("min_date"),
        F.max(day).alias("max_date"),
    )
    # One row per file, so numbering them in one partition is cheap.
    number = F.row_number().over(Window.orderBy("file")).cast("long")
    return files.withColumn("file_no", number).select("file_no", *files.columns[1:])


def write_date_partitioned(df: DataFrame, path: str, ts_col: str = "datetime", date_col: str = "event_date") -> DataFrame:
    """Store rows partitioned by the calendar day of ``ts_col``; rewriting replaces the folder."""
    rows = spread_by_range(df.withColumn(date_col, timestamp_to_date(ts_col)), [date_col], [ts_col])
    rows.write.mode(_write_mode(path)).partitionBy(date_col).parquet(path)
    _claim(path)
    return df.sparkSession.read.parquet(path)


def compact_calendar(
    df: DataFrame,
    path: str,
    as_of: dt.date | str,
    ts_col: str = "datetime",
    months: int = 3,
    years: int = 2,
) -> DataFrame:
    """Copy rows to a new location partitioned by age bucket (day, month or year).

    Ageing daily partitions collapse into month and year partitions, which
    keeps the file count of old data low.  Never writes over the source.
    """
    day = timestamp_to_date(ts_col)
    rows = spread_by_range(df.withColumn("period", calendar_bucket(day, as_of, months, years)), ["period"], [ts_col])
    rows.write.mode(_write_mode(path)).partitionBy("period").parquet(path)
    _claim(path)
    return df.sparkSession.read.parquet(path)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a small ordered report as one headered CSV folder and read it back typed.

    NULL is an empty field; 64-bit ids are written as integers and doubles in
    their shortest round-trip form.  Rewriting a folder made by this process
    replaces its contents.
    """
    df.coalesce(1).write.mode(_write_mode(path)).option("header", True).csv(path)
    _claim(path)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    return df.sparkSession.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)
