"""JDBC access to the service database or the reporting database used by dashboards."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from chatbazaar.session import is_local

SETTINGS_PREFIX = "spark.chatbazaar.jdbc."
DEFAULT_OPTIONS = {"numPartitions": "8", "fetchsize": "10000", "batchsize": "1000"}

# Spark stores strings as CLOB in these databases, which do not support CLOB comparisons.
_CLOB_TEXT_DATABASES = ("jdbc:derby", "jdbc:db2")
_EMBEDDED_URL_PREFIX = "jdbc:derby:memory:"


def is_jdbc_url(location: str) -> bool:
    return str(location).startswith("jdbc:")


def is_embedded(location: str) -> bool:
    return str(location).startswith(_EMBEDDED_URL_PREFIX)


def create_embedded_database(spark: SparkSession) -> str:
    """Return the URL of a new in-memory Derby database in the driver JVM, for trial runs."""
    if not is_local(spark):
        raise RuntimeError(
            "executors cannot reach an embedded database; give a JDBC URL"
        )
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"{_EMBEDDED_URL_PREFIX}{uuid.uuid4().hex};create=true"


class Database:
    """JDBC client for the tables in a database's current schema.

    Spark JDBC options, such as `user` and `password`, come from session settings prefixed with
    `spark.chatbazaar.jdbc.` and from `options`. `numPartitions` limits the number of connections
    per table.
    """

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self._url = url
        session_options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        self._options = {**DEFAULT_OPTIONS, **session_options, **(options or {})}
        if url.startswith(_CLOB_TEXT_DATABASES):
            self._options.setdefault("pushDownPredicate", "false")

    def read(self, table: str) -> DataFrame:
        """Read a table, partitioning the read on its first column if that is an integer."""
        df = self._load(dbtable=table)
        column, dtype = df.dtypes[0]
        if dtype not in ("int", "bigint"):
            return df
        quoted = self.quoted(column)
        bounds_query = (
            f"SELECT MIN({quoted}) AS low, MAX({quoted}) AS high FROM {table}"
        )
        low, high = self._load(query=bounds_query).first()
        if low is None:
            return df
        return self._load(
            dbtable=table, partitionColumn=column, lowerBound=low, upperBound=high
        )

    def writer(self, table: str, df: DataFrame) -> DataFrameWriter:
        return df.write.format("jdbc").options(
            url=self._url, dbtable=table, **self._options
        )

    def table_names(self) -> set[str]:
        """Return all table names in lowercase."""
        names = set()
        with self._connection() as connection:
            catalog = connection.getCatalog()
            schema = connection.getSchema()
            with closing(
                connection.getMetaData().getTables(catalog, schema, "%", None)
            ) as tables:
                while tables.next():
                    if tables.getString("TABLE_TYPE") in ("TABLE", "BASE TABLE"):
                        names.add(tables.getString("TABLE_NAME").lower())
        return names

    def transact(self, statements: Sequence[str]) -> None:
        """Execute statements in a single database transaction, which Spark's writer cannot do."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    for sql in statements:
                        statement.executeUpdate(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def quoted(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    def _load(self, **read_options: object) -> DataFrame:
        return self.spark.read.load(
            format="jdbc", url=self._url, **self._options, **read_options
        )

    @contextmanager
    def _connection(self):
        """Open a connection with Spark's connection factory, so the same JARs and options apply."""
        jvm = self.spark._jvm
        options_class = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )
        options = options_class(
            self._url, "unused", jvm.PythonUtils.toScalaMap(self._options)
        )
        with closing(
            self._dialect().createConnectionFactory(options).apply(-1)
        ) as connection:
            yield connection

    def _dialect(self):
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self._url
        )
