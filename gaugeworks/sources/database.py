"""Tables in a relational database, read and written in parallel over JDBC."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from gaugeworks.operators.merges import last_by_key
from gaugeworks.session import checkpoint_reliably
from gaugeworks.sources.folders import BatchId

BATCH_LOG_TABLE = "written_batches"

# SQLSTATE class 42 includes "table does not exist" errors.
_MISSING_OBJECT_SQLSTATE_CLASS = "42"


class DatabaseTable:
    """A JDBC table that is created on first write.

    Writes append by default, or upsert like ``UpsertTable`` when ``keys`` are given. Executors
    write to a staging table. A single database transaction then applies the staged rows and
    records the batch in ``BATCH_LOG_TABLE``, making each write atomic and idempotent. Upserts use
    the standard ``MERGE`` statement. ``connections`` limits the number of concurrent JDBC tasks.
    String key columns are created as ``VARCHAR(key_length)``.
    """

    ROWS_PER_REQUEST = 1_000

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        keys: Sequence[str] = (),
        version: str | None = None,
        connections: int = 16,
        key_length: int = 1_000,
    ):
        if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", name, re.ASCII):
            raise ValueError(f"{name!r} is not a plain table name")
        self.name = name
        self._spark = spark
        self._url = url
        self._keys = list(keys)
        self._version = version
        self._connections = connections
        self._key_length = key_length
        self._quote = (
            self._java("org.apache.spark.sql.jdbc.JdbcDialects")
            .get(url)
            .quoteIdentifier
        )

    def exists(self) -> bool:
        return self._has_table(self.name)

    def read(self, partition_col: str | None = None) -> DataFrame:
        """Read the table, range-partitioned on an integer column if there is one.

        ``partition_col`` defaults to the first integer key, then to the first integer column.
        Filters and column pruning are pushed down to the database.
        """
        reader = self._spark.read.option("fetchsize", self.ROWS_PER_REQUEST)
        unpartitioned_df = reader.jdbc(self._url, self.name)
        int_cols = [
            name
            for name, dtype in unpartitioned_df.dtypes
            if dtype in ("int", "bigint")
        ]
        partition_col = partition_col or next(
            (n for n in (*self._keys, *int_cols) if n in int_cols), None
        )
        if partition_col is None:
            return unpartitioned_df
        quoted_col = self._quote(partition_col)
        bounds_query = f"(SELECT MIN({quoted_col}) AS lo, MAX({quoted_col}) AS hi FROM {self.name}) bounds"
        lower_bound, upper_bound = self._spark.read.jdbc(
            self._url, bounds_query
        ).collect()[0]
        if lower_bound is None:
            return unpartitioned_df
        return reader.jdbc(
            self._url,
            self.name,
            partition_col,
            lower_bound,
            upper_bound,
            self._connections,
        )

    def write(self, df: DataFrame, batch_id: BatchId) -> None:
        if self._version:
            df = last_by_key(df, self._keys, [self._version])
        self.load(df, batch_id)

    def load(self, df: DataFrame, batch_id: BatchId) -> None:
        """Like ``write``, but skip the deduplication shuffle. Keys must already be unique."""
        self._create_missing(df)
        log_entry = (self.name, batch_id.writer, batch_id.number)
        committed_batches_sql = (
            f"{BATCH_LOG_TABLE} WHERE target_table = ? AND writer = ? AND batch_no >= ?"
        )
        if self._count(committed_batches_sql, *log_entry):
            return
        df = checkpoint_reliably(df)
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        try:
            self._save(df, staging_table)
            # A task lost just after committing is retried, which duplicates its staged rows.
            if self._count(staging_table) != df.count():
                raise RuntimeError(
                    f"rows for {self.name} were staged twice; run the batch again"
                )
            with self._transaction() as connection:
                self._execute(
                    connection,
                    f"INSERT INTO {BATCH_LOG_TABLE} VALUES (?, ?, ?)",
                    *log_entry,
                )
                self._execute(
                    connection, self._move_statement(staging_table, df.columns)
                )
        finally:
            if self._has_table(staging_table):
                with self._transaction() as connection:
                    self._execute(connection, f"DROP TABLE {staging_table}")

    def _move_statement(self, staging_table: str, column_names: Sequence[str]) -> str:
        columns = [self._quote(name) for name in column_names]
        column_list = ", ".join(columns)
        if not self._keys:
            return f"INSERT INTO {self.name} ({column_list}) SELECT {column_list} FROM {staging_table}"
        keys = [self._quote(key) for key in self._keys]
        merge_condition = " AND ".join(f"t.{key} = s.{key}" for key in keys)
        assignments = ", ".join(
            f"{name} = s.{name}" for name in columns if name not in keys
        )
        version_condition = ""
        if self._version:
            version_col = self._quote(self._version)
            version_condition = (
                f"AND (t.{version_col} IS NULL OR s.{version_col} >= t.{version_col})"
            )
        update_clause = (
            f"WHEN MATCHED {version_condition} THEN UPDATE SET {assignments}"
            if assignments
            else ""
        )
        insert_values = ", ".join(f"s.{name}" for name in columns)
        return (
            f"MERGE INTO {self.name} t USING {staging_table} s ON ({merge_condition}) {update_clause} "
            f"WHEN NOT MATCHED THEN INSERT ({column_list}) VALUES ({insert_values})"
        )

    def _create_missing(self, df: DataFrame) -> None:
        if not self._has_table(BATCH_LOG_TABLE):
            try:
                with self._transaction() as connection:
                    self._execute(
                        connection,
                        f"CREATE TABLE {BATCH_LOG_TABLE} (target_table VARCHAR(200) NOT NULL,"
                        " writer VARCHAR(200) NOT NULL, batch_no BIGINT NOT NULL,"
                        " PRIMARY KEY (target_table, writer, batch_no))",
                    )
            except Py4JJavaError:
                # Another table's writer may have created the batch log concurrently.
                if not self._has_table(BATCH_LOG_TABLE):
                    raise
        if not self.exists():
            self._save(df.limit(0), self.name)
            if self._keys:
                index_name = f"{self.name.rpartition('.')[2]}_key"
                key_list = ", ".join(self._quote(key) for key in self._keys)
                with self._transaction() as connection:
                    self._execute(
                        connection,
                        f"CREATE INDEX {index_name} ON {self.name} ({key_list})",
                    )

    def _save(self, df: DataFrame, table: str) -> None:
        writer = df.repartition(self._connections).write
        string_keys = [
            name
            for name, dtype in df.dtypes
            if name in self._keys and dtype == "string"
        ]
        if string_keys:
            # By default Spark maps strings to a large object type, which cannot be indexed.
            column_types = ", ".join(
                f"{name} VARCHAR({self._key_length})" for name in string_keys
            )
            writer = writer.option("createTableColumnTypes", column_types)
        writer.option("batchsize", self.ROWS_PER_REQUEST).jdbc(self._url, table)

    def _has_table(self, table: str) -> bool:
        try:
            self._count(f"{table} WHERE 1 = 0")
        except Py4JJavaError as error:
            if (error.java_exception.getSQLState() or "").startswith(
                _MISSING_OBJECT_SQLSTATE_CLASS
            ):
                return False
            raise
        return True

    def _count(self, from_clause: str, *params) -> int:
        with self._transaction() as connection:
            result_set = self._execute(
                connection, f"SELECT COUNT(*) FROM {from_clause}", *params
            )
            result_set.next()
            return result_set.getLong(1)

    @staticmethod
    def _execute(connection, sql: str, *params):
        statement = connection.prepareStatement(sql)
        for position, value in enumerate(params, 1):
            statement.setObject(position, value)
        statement.execute()
        return statement.getResultSet()

    @contextmanager
    def _transaction(self) -> Iterator:
        with closing(
            self._java("java.sql.DriverManager").getConnection(self._url)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _java(self, name: str):
        return getattr(self._spark._jvm, name)


def list_database_tables(spark: SparkSession, url: str) -> list[str]:
    """Return the lowercase table names in the current schema, excluding the batch log table."""
    table_names = set()
    with closing(
        getattr(spark._jvm, "java.sql.DriverManager").getConnection(url)
    ) as connection:
        result_set = connection.getMetaData().getTables(
            None, connection.getSchema(), "%", None
        )
        while result_set.next():
            if result_set.getString("TABLE_TYPE") == "TABLE":
                table_names.add(result_set.getString("TABLE_NAME").lower())
    return sorted(table_names - {BATCH_LOG_TABLE})
