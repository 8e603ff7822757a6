"""JDBC connection settings and transactions."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession

from millrace import storage
from millrace.session import is_single_process

SETTING_PREFIX = "spark.millrace.jdbc."


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection properties, and a limit on concurrent task connections."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database | None:
        """The database named by ``spark.millrace.jdbc.url``, or None if that is not set.

        ``connections`` is read from under the same prefix. Every other setting there, such as
        ``user`` and ``password``, becomes a connection property.
        """
        jdbc_conf = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        if "url" not in jdbc_conf:
            return None
        url = jdbc_conf.pop("url")
        connections = int(jdbc_conf.pop("connections", cls.connections))
        return cls(url, jdbc_conf, connections)

    @classmethod
    def embedded(cls, spark: SparkSession, base_dir: str) -> Database:
        """Return a new embedded Derby database, accessible only to tasks in the driver process.

        It is stored under ``base_dir``, or in memory if that path is not on the local filesystem.
        """
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {SETTING_PREFIX}url to a database that all executors reach"
            )
        null_stream = "java.io.OutputStream.nullOutputStream"
        spark._jvm.java.lang.System.getProperties().putIfAbsent(
            "derby.stream.error.method", null_stream
        )
        uri = urlparse(storage.to_uri(spark, base_dir))
        prefix = f"{unquote(uri.path)}/" if uri.scheme == "file" else "memory:"
        return cls(f"jdbc:derby:{prefix}{uuid.uuid4().hex};create=true")

    @property
    def product(self) -> str:
        """The subprotocol of the JDBC URL, such as derby, mysql or postgresql."""
        return self.url.split(":")[1]

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Transaction]:
        """Open a transaction for control statements. Commit on success and roll back on error."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


class Transaction:
    """Executes statements on one open connection. Bulk reads and writes use Spark tasks instead."""

    def __init__(self, connection) -> None:
        self._connection = connection
        self._quote = connection.getMetaData().getIdentifierQuoteString().strip()

    def identifier(self, name: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return self._quote + name.replace(self._quote, self._quote * 2) + self._quote

    def execute(self, sql: str, *parameters: str) -> int:
        """Run a statement and return the number of affected rows."""
        with closing(self._prepare(sql, parameters)) as statement:
            return statement.executeLargeUpdate()

    def number(self, sql: str, *parameters: str) -> int:
        """Run a scalar query and return its integer result, or 0 if it is null."""
        with closing(self._prepare(sql, parameters)) as statement:
            result = statement.executeQuery()
            result.next()
            return result.getLong(1)

    def rows(self, sql: str, *parameters: str, every: int = 1) -> list[tuple]:
        """Fetch a small result set, keeping every nth row, where n is ``every``."""
        with closing(self._prepare(sql, parameters)) as statement:
            result, rows = statement.executeQuery(), []
            columns = range(1, result.getMetaData().getColumnCount() + 1)
            while all(result.next() for _ in range(every)):
                rows.append(tuple(result.getObject(column) for column in columns))
            return rows

    def column_type(self, table: str, column: str) -> tuple[str, int]:
        """Return a column's database-specific type name and precision."""
        sql = f"SELECT {self.identifier(column)} FROM {table} WHERE 1 = 0"
        with closing(self._prepare(sql, ())) as statement:
            metadata = statement.executeQuery().getMetaData()
            return metadata.getColumnTypeName(1).upper(), metadata.getPrecision(1)

    def undo(self) -> None:
        """Roll back the current transaction."""
        self._connection.rollback()

    def _prepare(self, sql: str, parameters: tuple[str, ...]):
        statement = self._connection.prepareStatement(sql)
        for position, value in enumerate(parameters, start=1):
            statement.setString(position, value)
        return statement
