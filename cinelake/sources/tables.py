"""The table store of the silver and gold layers, on Parquet (or another table format).

A ``TableSpec`` declares one table: its database ('silver' or 'gold'), its name
(also its folder), its columns and types, and its partition column.  The store
writes tables below one root folder as ``<root>/<database>/<name>`` and always
reads them back with the declared schema, so partition columns keep their types
(a ``year`` of ``'0042'`` stays text rather than being re-inferred as 42).

Every append or overwrite first compares the batch with the declaration and
raises ``SchemaMismatch`` before any file is written when a column is extra,
missing or retyped; column order does not matter.  Partitioned writes are
rebalanced on the partition column, so adaptive execution splits a hot
partition value over several tasks instead of giving it to one.

A table lives in one of two folders below its own, ``a`` and ``b``.  A replacement
writes all new rows to the folder not in use and then publishes it, so a replacement that
breaks off leaves the old rows in place for every reader.  The registered table is
pointed at the published folder.  The folder before it keeps the old rows, for queries
that still run on them, until the next replacement.

Appends leave many small files.  ``compact`` merges those of the partitions that have any,
in a folder beside the table, and then puts the merged partitions in place of the old ones.

Registration creates the two databases and one external table per spec in the
session catalog, idempotently, and recovers partitions so every folder on disk
is visible to SQL.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.session import unsorted_writes, whole_file_reads


class SchemaMismatch(ValueError):
    """A batch whose columns or types differ from the table it is written to."""


class MissingTable(LookupError):
    """A table that was never written."""


class TableTaken(ValueError):
    """A table name that the catalog already uses for other data."""


@dataclass(frozen=True)
class TableSpec:
    database: str
    name: str
    schema: str
    partition_by: str | None = None

    @property
    def qualified_name(self) -> str:
        return f"{self.database}.{self.name}"

    def struct(self) -> T.StructType:
        return T.StructType.fromDDL(self.schema)


SILVER_METADATA = TableSpec(
    "silver",
    "metadata",
    "item_id bigint, title string, directedBy array<string>, starring array<string>, "
    "dateAdded string, year string",
    "year",
)
SILVER_REVIEWS = TableSpec("silver", "reviews", "item_id bigint, txt string, item_id_range bigint", "item_id_range")
SILVER_RATINGS = TableSpec(
    "silver",
    "ratings",
    "item_id bigint, user_id bigint, rating double, rated_at timestamp, item_id_interval bigint",
    "item_id_interval",
)
SILVER_TAG_COUNT = TableSpec(
    "silver", "tag_count", "item_id bigint, tag_id bigint, num bigint, item_id_interval bigint", "item_id_interval"
)
SILVER_TAGS = TableSpec("silver", "tags", "tag_id bigint, tag string")

GOLD_MOVIE_ANALYTICS = TableSpec(
    "gold",
    "movie_analytics",
    "item_id bigint, title string, avg_discrepancy double, avg_rating double, num_reviews bigint",
)
GOLD_TAG_RATINGS = TableSpec(
    "gold", "tag_ratings_over_years", "tag string, year string, avg_rating double, num_movies bigint"
)
GOLD_PEOPLE_BY_DECADE = TableSpec(
    "gold",
    "popular_people_by_decade",
    "role string, name string, decade bigint, num_movies bigint, avg_rating double",
)

SILVER_TABLES = (SILVER_METADATA, SILVER_REVIEWS, SILVER_RATINGS, SILVER_TAG_COUNT, SILVER_TAGS)
GOLD_TABLES = (GOLD_MOVIE_ANALYTICS, GOLD_TAG_RATINGS, GOLD_PEOPLE_BY_DECADE)


def _shape(schema: T.StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def check_schema(df: DataFrame, spec: TableSpec) -> None:
    """Raise ``SchemaMismatch`` unless ``df`` has exactly the spec's columns and types."""
    have, want = _shape(df.schema), _shape(spec.struct())
    if have == want:
        return
    extra = sorted(set(have) - set(want))
    missing = sorted(set(want) - set(have))
    retyped = sorted(c for c in set(have) & set(want) if have[c] != want[c])
    details = []
    if extra:
        details.append(f"extra columns {extra}")
    if missing:
        details.append(f"missing columns {missing}")
    if retyped:
        details.append("retyped " + ", ".join(f"{c}: {have[c]} instead of {want[c]}" for c in retyped))
    raise SchemaMismatch(f"batch does not match table {spec.qualified_name}: " + "; ".join(details))


def null_safe_join(left: DataFrame, right: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Join on equal values of ``columns``, null matching null; right columns are renamed first."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in columns])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in columns])
    return left.join(renamed, cond, how)


# Session setting naming the table format; "parquet" unless a cluster provides another,
# such as "delta", whose own log then makes overwrites atomic.
FORMAT_CONF = "cinelake.tableFormat"
# Table property of tables registered from a scratch store.
SCRATCH = "cinelake.scratch"
# Plain file formats: read with the declared schema so partition values keep their types.
# Table formats with their own schema log (such as delta) are read as stored.
FILE_FORMATS = {"parquet", "orc", "json", "csv", "avro"}
# The folders of a table that its replacements fill in turn.
FOLDERS = ("a", "b")
# Compaction merges files that fit together into one of this size.
FILE_BYTES = 128 << 20


def _partition_value(folder: str) -> str | None:
    """The value that a partition's folder is named after, as text."""
    value = folder.partition("=")[2]
    return None if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value)


class TableStore:
    """Tables of both layers below one root folder, in Parquet or the configured format."""

    def __init__(self, spark: SparkSession, root: str, table_format: str | None = None, scratch: bool = False):
        """``scratch`` marks a store of one run, whose registered tables later runs may replace."""
        self.spark = spark
        self.scratch = scratch
        self.root = root.rstrip("/")
        self.format = (table_format or spark.conf.get(FORMAT_CONF, "parquet")).lower()

    def home(self, spec: TableSpec) -> str:
        """The folder that holds all of the table's files."""
        return f"{self.root}/{spec.database}/{spec.name}"

    def _marks(self, spec: TableSpec, step: str) -> list[str]:
        marks = self._hadoop_path(f"{self.home(spec)}/_{step}")
        files = marks.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return [found.getPath().getName() for found in files.listStatus(marks)] if files.exists(marks) else []

    def _mark(self, spec: TableSpec, step: str, name: str) -> None:
        mark = self._hadoop_path(f"{self.home(spec)}/_{step}/{name}")
        mark.getFileSystem(self.spark._jsc.hadoopConfiguration()).createNewFile(mark)

    def _published(self, spec: TableSpec) -> tuple[int, str]:
        """How often the table was replaced, and the folder that holds its rows; (0, "") if it is not stored."""
        names = (name.split("-") for name in self._marks(spec, "published"))
        return max(((int(number), folder) for number, folder in names), default=(0, ""))

    def path(self, spec: TableSpec) -> str:
        """The folder with the table's current rows."""
        if self.format not in FILE_FORMATS:
            return self.home(spec)
        return f"{self.home(spec)}/{self._published(spec)[1] or FOLDERS[0]}"

    def stored(self, spec: TableSpec) -> bool:
        return bool(self._published(spec)[0]) if self.format in FILE_FORMATS else self.exists(self.home(spec))

    def _write(self, df: DataFrame, spec: TableSpec, mode: str, path: str) -> None:
        check_schema(df, spec)
        ordered = df.select(*spec.struct().fieldNames())
        writer_input = ordered.hint("rebalance", F.col(spec.partition_by)) if spec.partition_by else ordered
        writer = writer_input.write.format(self.format).mode(mode)
        if spec.partition_by:
            writer = writer.partitionBy(spec.partition_by)
        writer.save(path)

    def append(self, df: DataFrame, spec: TableSpec) -> None:
        """Add the batch to the table; nothing already stored is touched or de-duplicated.

        When the table is registered here, its new partitions are made visible at once.
        """
        if self.format in FILE_FORMATS and not self.stored(spec):
            self.overwrite(df, spec)
            return
        self._place_merged(spec)
        self._write(df, spec, "append", self.path(spec))
        self._refresh_if_registered(spec)

    def not_stored(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """The rows of ``df`` that the table lacks, compared as whole rows (null equals null).

        Only the partitions that ``df`` has rows for are read.
        """
        stored = self.read(spec, missing_ok=True)
        if spec.partition_by:
            touched = stored.join(df.select(spec.partition_by).distinct(), spec.partition_by, "left_semi")
            stored = touched.unionByName(stored.filter(F.col(spec.partition_by).isNull()))
        return null_safe_join(df, stored, spec.struct().fieldNames(), "left_anti")

    def overwrite(self, df: DataFrame, spec: TableSpec) -> None:
        """Replace the whole table with the batch, which may be derived from the table itself.

        The old rows stay until all new ones are written, in the catalog too.
        """
        if self.format not in FILE_FORMATS:
            self._write(df, spec, "overwrite", self.home(spec))
        else:
            # A table left behind by a run that broke off before the last step would lose its files now.
            self._refresh_if_registered(spec)
            number, folder = self._published(spec)
            free = FOLDERS[folder == FOLDERS[0]]
            self._write(df, spec, "overwrite", f"{self.home(spec)}/{free}")
            self._mark(spec, "published", f"{number + 1}-{free}")
        self._refresh_if_registered(spec)

    def _empty(self, spec: TableSpec, folder: str) -> None:
        self._write(self.spark.createDataFrame([], spec.struct()), spec, "overwrite", f"{self.home(spec)}/{folder}")

    def clear_replaced(self, spec: TableSpec) -> None:
        """Leave no file of the rows that the last replacement replaced."""
        if self.format in FILE_FORMATS and self.stored(spec):
            self._empty(spec, FOLDERS[self._published(spec)[1] == FOLDERS[0]])
            if self._marks(spec, "merged") and not self._unplaced(spec):
                self._empty(spec, "merged")

    # Compaction ----------------------------------------------------------

    def _files_in(self, path: str) -> DataFrame:
        """(partition, bytes) of each data file of a partitioned table; ``partition`` is its folder's name."""
        listed = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "part-*")
        # Only names and lengths are selected, so no file is opened.
        return listed.load(path).select(F.element_at(F.split("path", "/"), -2).alias("partition"), F.col("length").alias("bytes"))

    def partition_files(self, spec: TableSpec) -> DataFrame:
        """(partition, bytes) of each data file of the stored table."""
        return self._files_in(self.path(spec))

    def _file_sizes(self, path: str) -> list[Row]:
        """Per partition below ``path``: its number of files, the bytes of the two smallest, and how many files it should have."""
        smallest = F.row_number().over(Window.partitionBy("partition").orderBy("bytes"))
        # Files of one to two times the size: no two of them fit together into one.
        fitting = F.greatest(F.lit(1), F.floor(F.sum("bytes") / FILE_BYTES))
        return self._files_in(path).withColumn("place", smallest).groupBy("partition").agg(
            F.count(F.lit(1)).alias("files"),
            F.sum(F.when(F.col("place") <= 2, F.col("bytes"))).alias("smallest_two"),
            fitting.alias("fitting_files"),
        ).collect()

    def _partition_rows(self, spec: TableSpec, path: str, partitions: list[Row]) -> DataFrame:
        reader = self.spark.read.format(self.format).schema(spec.struct()).option("basePath", path)
        return reader.load([f"{path}/{found.partition}" for found in partitions])

    def _in_large_files(self, spec: TableSpec, path: str, partitions: list[Row]) -> DataFrame:
        """The rows of the partitions below ``path``, dealt so that each task writes one file of fitting size."""
        *firsts, total = accumulate((found.fitting_files for found in partitions), initial=0)
        layout = self.spark.createDataFrame(
            [(_partition_value(found.partition), found.fitting_files, first) for found, first in zip(partitions, firsts)],
            "_value string, _files bigint, _first bigint",
        )
        rows, columns = self._partition_rows(spec, path, partitions), spec.struct().fieldNames()
        same = rows[spec.partition_by].eqNullSafe(F.col("_value").cast(rows.schema[spec.partition_by].dataType))
        target = F.col("_first") + F.pmod(F.xxhash64(*columns), F.col("_files"))
        dealt = rows.join(F.broadcast(layout), same, "left")
        return dealt.repartitionById(total, F.coalesce(target, F.lit(0)).cast("int")).select(*columns)

    def compact(self, spec: TableSpec) -> None:
        """Merge the small files of a partitioned table; its rows stay as they are.

        Partitions in which no two files fit together into one of ``FILE_BYTES`` are left
        alone.  If a run breaks off, ``read`` still finds every row once, and the next append
        or compaction finishes the work.  Until then SQL may miss partitions that were being
        put in place.  No other run may write to the table meanwhile.
        """
        if self.format not in FILE_FORMATS or not spec.partition_by:
            raise ValueError(f"only partitioned tables of plain files are compacted, not {spec.qualified_name}")
        self._place_merged(spec)
        sizes = self._file_sizes(self.path(spec))
        partitions = [found for found in sizes if found.files > 1 and found.smallest_two <= FILE_BYTES]
        if partitions:
            merged = self._in_large_files(spec, self.path(spec), partitions)
            self._save_partitions(merged, spec, f"{self.home(spec)}/merged", "static")
            self._mark(spec, "merged", f"{self._published(spec)[0]}-{len(self._marks(spec, 'merged'))}")
            self._place_merged(spec)
            self._refresh_if_registered(spec)

    def _save_partitions(self, df: DataFrame, spec: TableSpec, path: str, replaced: str) -> None:
        """Replace all partitions below ``path`` ('static') or those that ``df`` has rows for ('dynamic')."""
        writer = df.write.format(self.format).mode("overwrite").option("partitionOverwriteMode", replaced)
        with unsorted_writes(self.spark):
            writer.partitionBy(spec.partition_by).save(path)

    def _unplaced(self, spec: TableSpec) -> list[str]:
        """The mark of merged partitions that may not all be in place; a replaced table has none."""
        waiting = set(self._marks(spec, "merged")) - set(self._marks(spec, "placed"))
        return [name for name in waiting if name.startswith(f"{self._published(spec)[0]}-")]

    def _place_merged(self, spec: TableSpec) -> None:
        """Put merged partitions in place of the old ones; doing so again changes nothing."""
        for name in self._unplaced(spec):
            path = f"{self.home(spec)}/merged"
            sizes = self._file_sizes(path)
            # Merged files are often smaller than estimated from the files before them.
            misfits = [found for found in sizes if found.files != found.fitting_files]
            fits = [found for found in sizes if found.files == found.fitting_files]
            if fits:
                with whole_file_reads(self.spark):
                    self._save_partitions(self._partition_rows(spec, path, fits), spec, self.path(spec), "dynamic")
            if misfits:
                self._save_partitions(self._in_large_files(spec, path, misfits), spec, self.path(spec), "dynamic")
            self._mark(spec, "placed", name)
            self._empty(spec, "merged")

    def _location_of(self, spec: TableSpec) -> str | None:
        if not self.spark.catalog.tableExists(spec.qualified_name):
            return None
        row = (
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {spec.qualified_name}")
            .filter(F.col("col_name") == "Location")
            .select("data_type")
            .first()
        )
        return None if row is None else row[0]

    def _registered_here(self, spec: TableSpec) -> bool:
        location = self._location_of(spec)
        plain = lambda path: path.rstrip("/").split(":")[-1]
        return location is not None and f"{plain(location)}/".startswith(f"{plain(self.home(spec))}/")

    def _refresh_if_registered(self, spec: TableSpec) -> None:
        """Make a registered table show the published rows."""
        if not self._registered_here(spec):
            return
        if self._location_of(spec).rstrip("/").split(":")[-1] != self.path(spec).split(":")[-1]:
            # Partitions keep their own locations, so a new entry takes the place of the old one when it is complete.
            following = f"{spec.qualified_name}__next"
            self.spark.sql(f"DROP TABLE IF EXISTS {following}")
            self._create(spec, following)
            self.spark.sql(f"DROP TABLE {spec.qualified_name}")
            self.spark.sql(f"ALTER TABLE {following} RENAME TO {spec.qualified_name}")
        self.recover_partitions(spec)
        self.spark.catalog.refreshTable(spec.qualified_name)

    def _hadoop_path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        found = self._hadoop_path(path)
        return found.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(found)

    def read(self, spec: TableSpec, missing_ok: bool = False) -> DataFrame:
        """The stored rows with the declared types.

        Raises ``MissingTable`` if the table was never written, unless ``missing_ok`` asks
        for an empty frame then.
        """
        path = self.path(spec)
        if not self.stored(spec):
            if missing_ok:
                return self.spark.createDataFrame([], spec.struct())
            raise MissingTable(f"{spec.qualified_name} is not stored at {path}")
        if self.format in FILE_FORMATS:
            reader = self.spark.read.format(self.format).schema(spec.struct())
            if not self._unplaced(spec):
                return reader.load(path)
            merged = reader.load(f"{self.home(spec)}/merged")
            others = null_safe_join(reader.load(path), merged.select(spec.partition_by).distinct(), [spec.partition_by], "left_anti")
            return others.unionByName(merged)
        stored = self.spark.read.format(self.format).load(path)
        return stored.select(*[F.col(f.name).cast(f.dataType) for f in spec.struct().fields])

    # Catalog -------------------------------------------------------------

    def create_database(self, database: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}/_catalog/{database}.db'")

    def _replaceable(self, spec: TableSpec, replace: bool) -> bool:
        """Whether the registered table may point elsewhere; only external ones keep their files then."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {spec.qualified_name}").collect()
        told = {row["col_name"]: row["data_type"] or "" for row in rows}
        return told.get("Type") == "EXTERNAL" and (replace or f"{SCRATCH}=true" in told.get("Table Properties", ""))

    def register(self, spec: TableSpec, replace: bool = False) -> None:
        """Register the table under its name, idempotently, with every partition visible.

        Raises ``TableTaken`` if the name belongs to other data.  An external table is
        pointed here instead if ``replace`` asks for it, or if it came from a scratch store.
        """
        self.create_database(spec.database)
        if self.spark.catalog.tableExists(spec.qualified_name) and not self._registered_here(spec):
            if not self._replaceable(spec, replace and not self.scratch):
                raise TableTaken(f"{spec.qualified_name} is registered at {self._location_of(spec)}")
            self.spark.sql(f"DROP TABLE {spec.qualified_name}")
        self._create(spec, spec.qualified_name)
        self._refresh_if_registered(spec)

    def _create(self, spec: TableSpec, name: str) -> None:
        partitioned = f" PARTITIONED BY ({spec.partition_by})" if spec.partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({spec.schema}) USING {self.format}{partitioned}"
            f" LOCATION '{self.path(spec)}' TBLPROPERTIES ('{SCRATCH}' = '{str(self.scratch).lower()}')"
        )
        if self.format in FILE_FORMATS and spec.partition_by:
            self.spark.catalog.recoverPartitions(name)

    def recover_partitions(self, spec: TableSpec) -> None:
        """Make partition folders written since registration visible to the catalog."""
        registered = self.spark.catalog.tableExists(spec.qualified_name)
        if self.format in FILE_FORMATS and spec.partition_by and registered:
            self.spark.catalog.recoverPartitions(spec.qualified_name)
            self.spark.catalog.refreshTable(spec.qualified_name)

    def partitions(self, spec: TableSpec) -> DataFrame:
        """Partition specs the catalog holds for the table, e.g. ``year=1995``."""
        return self.spark.sql(f"SHOW PARTITIONS {spec.qualified_name}")
