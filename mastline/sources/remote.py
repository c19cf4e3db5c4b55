"""A table in an external database, written over JDBC by overwriting one slice of rows at a time."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameWriter


@dataclass(frozen=True)
class RemoteTable:
    """A JDBC table. ``options`` are Spark JDBC data source options, such as ``user`` or ``numPartitions``."""

    url: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def replace(self, rows: DataFrame, column: str, value: datetime) -> None:
        """Replace the rows where ``column`` equals ``value`` with ``rows``, which must be distinct.

        Executors write to a staging table in parallel, then a single transaction deletes the old rows and inserts
        the new ones. A retried task may stage its rows twice, so the insert deduplicates them.
        """
        staging_table = f"{self.name}_mastline_staging"
        self._writer(rows.limit(0), self.name).save(mode="ignore")
        # Stage null strings as empty strings, because some dialects bind them with a type that the column rejects.
        self._writer(rows.fillna(""), staging_table).save(mode="overwrite")

        jvm = rows.sparkSession._jvm
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        column_types = {
            dialect.quoteIdentifier(name): dtype for name, dtype in rows.dtypes
        }
        select_list = ", ".join(
            f"NULLIF({name}, '')" if dtype == "string" else name
            for name, dtype in column_types.items()
        )
        insert_sql = f"INSERT INTO {self.name} ({', '.join(column_types)}) SELECT DISTINCT {select_list} FROM {staging_table}"
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.options))
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            delete_stmt = connection.prepareStatement(
                f"DELETE FROM {self.name} WHERE {dialect.quoteIdentifier(column)} = ?"
            )
            local_datetime = jvm.java.time.LocalDateTime.parse(value.isoformat())
            delete_stmt.setTimestamp(
                1, dialect.convertTimestampNTZToJavaTimestamp(local_datetime)
            )
            delete_stmt.executeUpdate()
            connection.createStatement().executeUpdate(insert_sql)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _writer(self, rows: DataFrame, table_name: str) -> DataFrameWriter:
        return rows.write.format("jdbc").options(
            **self.options, url=self.url, dbtable=table_name
        )
