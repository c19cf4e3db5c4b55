"""Tables that jobs persist across steps and runs.

These are external Parquet tables in a database in the session catalog. Data is never overwritten in
place: a write goes to a new directory, and partition locations are updated in the catalog only after
it completes. Readers therefore never see a failed write.

When rows are dropped or replaced, their files are deleted if this application wrote them. Files from
earlier runs are only unregistered; :meth:`Store.unused_folders` lists them for the storage owner to
clean up. Each table is expected to have a single writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, collect_set, to_json
from pyspark.sql.types import StructType

from mastline.functions.text import sql_string, isin_as_string
from mastline.runtime import cached, get_file_system, new_scratch_path

# A table's partition column values, as strings.
Partition = tuple[str, ...]

CREATED_TABLE_PROPERTY = "mastline.created"
# Characters that Spark percent-encodes in partition directory names.
PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

# Partition directories written by this process, per table. Only these are ever deleted.
_written_in_this_run: dict[str, dict[Partition, str]] = {}


class Store:
    """A database in the session catalog. It outlives the application if the catalog is persistent."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = _validate_identifier(database)
        location_clause = f" LOCATION {sql_string(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}{location_clause}")
        self.location = unquote(
            spark.catalog.getDatabase(self.database).locationUri
        ).rstrip("/")

    @classmethod
    def open(cls, spark: SparkSession, database: str | None = None) -> Store:
        """Open the named database, or create an empty one in the shared scratch directory if no name is given."""
        if database:
            return cls(spark, database)
        return cls(
            spark, f"mastline_{uuid.uuid4().hex}", new_scratch_path(spark, "store")
        )

    def sibling(self, suffix: str) -> Store:
        """Open the database ``<database>_<suffix>``, creating it next to this one unless it already exists."""
        return Store(
            self.spark, f"{self.database}_{suffix}", f"{self.location}_{suffix}"
        )

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table with ``rows`` and return the stored rows."""
        table = Table(self, name, rows.schema)
        table.replace(rows)
        return table.read()

    def split(
        self,
        rows: DataFrame,
        target: Column,
        table_columns: Mapping[str, Sequence[str]],
    ) -> list[DataFrame]:
        """Like :meth:`save`, but write several tables, each with the given columns, in a single pass.

        ``target`` holds the destination table name for each row.
        """
        tables = {
            name: Table(self, name, rows.select(*columns).schema)
            for name, columns in table_columns.items()
        }
        output_dir = f"{self.location}/split-{uuid.uuid4().hex}"
        rows.withColumn("target", target).write.parquet(
            output_dir, partitionBy="target"
        )
        for name, table in tables.items():
            table._point_to({(): f"{output_dir}/target={name}"})
        return [table.read() for table in tables.values()]

    def unused_folders(self) -> list[str]:
        """List directories with orphaned data files, left by dropped or replaced rows and incomplete writes."""
        reader = self.spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        files = set(reader.load(self.location).inputFiles())
        for table in (
            self.spark.sql(f"SHOW TABLES IN {self.database}")
            .where("NOT isTemporary")
            .collect()
        ):
            files -= set(
                self.spark.table(f"{self.database}.{table.tableName}").inputFiles()
            )
        return sorted({unquote(file.rpartition("/")[0]) for file in files})


class Table:
    """A table that writes, overwrites and drops entire partitions. It is created if it does not exist.

    Partition values are stored as strings, which every metastore supports, and cast back to the
    declared types on read. With ``gather``, rows are rebalanced before writing, so a small partition gets
    one file while a large one is still spread across many tasks. Tables written one or two partitions
    at a time can skip that shuffle.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        *,
        gather: bool = True,
        sort_by: str | None = None,
        compression: str = "snappy",
        comment: str = "",
    ):
        self.spark = store.spark
        self.name = f"{store.database}.{_validate_identifier(name)}"
        self.partition_by = list(partition_by)
        self.gather = gather
        self.sort_by = sort_by
        self.compression = compression
        self.types = {
            field.name: field.dataType.simpleString() for field in _parse_schema(schema)
        }
        self._stored_types = self.types | dict.fromkeys(partition_by, "string")
        self._root = f"{store.location}/{name}"
        self._own_folders = _written_in_this_run.setdefault(self._root, {})
        if not self.spark.catalog.tableExists(self.name):
            self._create(comment)
        elif (
            self.spark.sql(
                f"SHOW TBLPROPERTIES {self.name} ('{CREATED_TABLE_PROPERTY}')"
            )
            .collect()[0]
            .value
            != "true"
        ):
            raise ValueError(
                f"{self.name} was not created by this library, which therefore will not write to it"
            )

    def partitions(self) -> set[Partition]:
        """Return the registered partitions, including empty ones, without reading any data."""
        if not self.partition_by:
            return {()}
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {
            tuple(unquote(part.split("=", 1)[1]) for part in row[0].split("/"))
            for row in partition_rows
        }

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        df = self.spark.table(self.name)
        if partitions is not None:
            selected = sorted(_as_partitions(partitions))
            # The first filter can be pushed down to the metastore; the second matches the exact partitions.
            df = df.where(
                isin_as_string(
                    self.partition_by[0], {partition[0] for partition in selected}
                )
            )
            if len(self.partition_by) > 1:
                df = df.where(
                    isin_as_string(
                        f"concat_ws('/', {', '.join(self.partition_by)})",
                        map("/".join, selected),
                    )
                )
        return _cast_columns(df, self.types)

    def append(self, rows: DataFrame) -> None:
        """Append rows to an unpartitioned table."""
        _cast_columns(rows, self.types).write.insertInto(self.name)

    def replace(
        self, rows: DataFrame, partitions: Iterable[object] = (), **static_spec: object
    ) -> set[Partition]:
        """Overwrite the partitions present in ``rows`` and return those partitions.

        Any of ``partitions`` that receive no rows are left registered and empty. ``static_spec`` sets static
        values for the trailing partition columns. An unpartitioned table is fully overwritten.
        """
        dynamic_cols = self.partition_by[: len(self.partition_by) - len(static_spec)]
        suffix = tuple(
            str(static_spec[column])
            for column in self.partition_by[len(dynamic_cols) :]
        )
        output_dir = self._new_folder()
        stored_types = {
            column: dtype
            for column, dtype in self._stored_types.items()
            if column not in static_spec
        }
        written = {
            values + suffix
            for values in self._write(
                _cast_columns(rows, stored_types), dynamic_cols, output_dir
            )
        }
        self._point_to(
            {
                partition: "/".join(
                    [output_dir, *map(_partition_folder_name, dynamic_cols, partition)]
                )
                for partition in written | _as_partitions(partitions)
            }
        )
        return written

    def register(self, partitions: Iterable[object]) -> None:
        """Add empty partitions, leaving existing ones unchanged."""
        self._point_to(
            {
                partition: self._new_folder()
                for partition in _as_partitions(partitions) - self.partitions()
            }
        )

    def drop(self, partitions: Iterable[object]) -> None:
        """Drop partitions and their rows, ignoring partitions that do not exist."""
        partitions = _as_partitions(partitions)
        self._unregister(partitions)
        self._delete_own_folders(partitions)

    def _unregister(self, partitions: set[Partition]) -> None:
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(self._spec, sorted(partitions)))}"
            )

    def _create(self, comment: str) -> None:
        fs, root = get_file_system(self.spark, self._root)
        if fs.exists(root):
            raise ValueError(
                f"{self._root} exists, but the catalog has no table {self.name}; is it persistent?"
            )
        columns_ddl = ", ".join(
            f"`{column}` {dtype}" for column, dtype in self._stored_types.items()
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({columns_ddl}) USING parquet {partition_clause} COMMENT {sql_string(comment)} "
            f"LOCATION {self._existing(self._new_folder())} TBLPROPERTIES ('{CREATED_TABLE_PROPERTY}' = 'true')"
        )

    def _new_folder(self) -> str:
        return f"{self._root}/{uuid.uuid4().hex}"

    def _existing(self, directory: str) -> str:
        """Return the directory as a SQL literal, creating it if missing to avoid warnings on read."""
        fs, path = get_file_system(self.spark, directory)
        fs.mkdirs(path)
        return sql_string(directory)

    def _spec(self, partition: Partition) -> str:
        values = ", ".join(
            f"{column} = {sql_string(value)}"
            for column, value in zip(self.partition_by, partition)
        )
        return f"PARTITION ({values})" if values else ""

    def _write(
        self, rows: DataFrame, dynamic_cols: list[str], output_dir: str
    ) -> set[Partition]:
        """Write the rows to a new directory and return the distinct values of ``dynamic_cols``."""
        if not dynamic_cols:
            rows.write.parquet(output_dir, compression=self.compression)
            return {()}
        observation = Observation()
        rows = rows.hint("rebalance", *dynamic_cols) if self.gather else rows
        rows = rows.observe(
            observation, to_json(collect_set(array(*dynamic_cols))).alias("values")
        )
        rows = (
            rows.sortWithinPartitions(*dynamic_cols, self.sort_by)
            if self.sort_by
            else rows
        )
        rows.write.parquet(
            output_dir, partitionBy=dynamic_cols, compression=self.compression
        )
        return set(map(tuple, json.loads(observation.get["values"])))

    def _point_to(self, locations: dict[Partition, str]) -> None:
        """Set partition locations to directories just created by this run, in at most two DDL statements.

        A failure between the two leaves all these partitions unregistered, never partly updated, and deletes no files.
        """
        existing = locations.keys() & self.partitions()
        if len(existing) == len(locations) == 1:
            [(partition, path)] = locations.items()
            self.spark.sql(
                f"ALTER TABLE {self.name} {self._spec(partition)} SET LOCATION {self._existing(path)}"
            )
        elif locations:
            specs = (
                f"{self._spec(partition)} LOCATION {sql_string(path)}"
                for partition, path in locations.items()
            )
            self._unregister(existing)
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(specs)}")
        self._delete_own_folders(existing)
        self._own_folders.update(locations)

    def _delete_own_folders(self, partitions: set[Partition]) -> None:
        """Delete the files of dropped or replaced partitions, but only those written by this run."""
        for partition in partitions & self._own_folders.keys():
            fs, path = get_file_system(self.spark, self._own_folders.pop(partition))
            fs.delete(path, True)


class VersionedTable:
    """A table that supports read-modify-write updates, such as a control table or a running total.

    Updates are copy-on-write. Each writes a new revision of the slices (``slice_by`` partitions) it changes,
    and readers see the latest revision of each slice, so a failed update loses no data. Retrying
    an update with the same revision number starts again from the state before that revision.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType | str,
        slice_by: str | None = None,
        *,
        gather: bool = True,
    ):
        partition_by = [slice_by, "revision"] if slice_by else ["revision"]
        self.slice_by = slice_by
        self._table = Table(
            store,
            name,
            extend_schema(schema, "revision bigint"),
            partition_by,
            gather=gather,
        )

    def last_revision(self) -> int:
        """Return the latest revision number, or -1 if the table has never been written."""
        return _last_revision(self._table.partitions())

    def is_new(self) -> bool:
        return self.last_revision() < 0

    def slices(self) -> list[str]:
        """Return all slice column values written so far, as strings."""
        return sorted({partition[0] for partition in self._table.partitions()})

    def read(self, slices: Iterable[object] | None = None) -> DataFrame:
        """Read the latest revision of the given slices, or of all slices by default."""
        return self._read(_latest_partitions(self._table.partitions()), slices)

    def write(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``."""
        self.update(lambda existing_df: rows)

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        slices: Iterable[object] | None = None,
        revision: int | None = None,
    ) -> set[Partition]:
        """Rewrite the given slices (all by default) by applying ``transform``, and return the slices written.

        The result may also add new slices. A revision lower than the latest one is rejected,
        because the rows it would be based on are no longer retained.
        """
        existing = self._table.partitions()
        latest_revision = _last_revision(existing)
        revision = latest_revision + 1 if revision is None else revision
        if revision < latest_revision:
            raise ValueError(
                f"{self._table.name} is at revision {latest_revision} and cannot go back to {revision}"
            )
        base = _latest_partitions(
            partition for partition in existing if int(partition[-1]) < revision
        )
        self._table.drop(
            partition for partition in existing - base if int(partition[-1]) < revision
        )
        affected = (
            {partition[:-1] for partition in existing}
            if slices is None
            else _as_partitions(slices)
        )
        new_partitions = [(*key, revision) for key in affected]
        written = self._table.replace(
            transform(self._read(base, affected)), new_partitions, revision=revision
        )
        return affected | {partition[:-1] for partition in written}

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        revision: int | None = None,
    ) -> set[Partition]:
        """Upsert with ``combine(existing_df, updates_df)``, rewriting and returning only the affected slices."""
        if not self.slice_by or self.is_new():
            return self.update(
                lambda existing_df: combine(existing_df, updates_df), revision=revision
            )
        with cached(updates_df):
            slices = collect_partition_values(updates_df, self.slice_by)
            return self.update(
                lambda existing_df: combine(existing_df, updates_df), slices, revision
            )

    def _read(
        self, partitions: set[Partition], slices: Iterable[object] | None
    ) -> DataFrame:
        if slices is not None:
            selected = _as_partitions(slices)
            partitions = {
                partition for partition in partitions if partition[:-1] in selected
            }
        return self._table.read(partitions).drop("revision")


def extend_schema(schema: StructType | str, extra_columns: str) -> StructType:
    """Return the schema with ``extra_columns`` appended."""
    return StructType([*_parse_schema(schema), *_parse_schema(extra_columns)])


def collect_partition_values(rows: DataFrame, partition_column: str) -> list[str]:
    """Collect the distinct values of a partition column (days, months or shards) as sorted strings."""
    return sorted(
        row[0]
        for row in rows.select(col(partition_column).cast("string"))
        .distinct()
        .collect()
    )


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} is not a valid database or table name")
    return name


def _partition_folder_name(column: str, value: str) -> str:
    return f"{column}=" + PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value
    )


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _cast_columns(rows: DataFrame, types: dict[str, str]) -> DataFrame:
    return rows.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in types.items())
    )


def _as_partitions(values: Iterable[object]) -> set[Partition]:
    return {
        tuple(map(str, value)) if isinstance(value, tuple) else (str(value),)
        for value in values
    }


def _last_revision(partitions: Iterable[Partition]) -> int:
    return max((int(partition[-1]) for partition in partitions), default=-1)


def _latest_partitions(partitions: Iterable[Partition]) -> set[Partition]:
    sorted_partitions = sorted(partitions, key=lambda partition: int(partition[-1]))
    return set({partition[:-1]: partition for partition in sorted_partitions}.values())
