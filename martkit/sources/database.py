"""Read and write tables in a relational database schema over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.numeric import finite_or_null, is_finite
from martkit.session import is_single_process

URL_SETTING = "spark.martkit.jdbc.url"
USER_SETTING = "spark.martkit.jdbc.user"
PASSWORD_SETTING = "spark.martkit.jdbc.password"
EMBEDDED_URL = "jdbc:derby:memory:martkit;create=true"

_JDBC_BATCH_SIZE = "10000"
_MAX_LOAD_ATTEMPTS = 3
# Derby does not support NaN or infinity, so those values are stored as JSON in an extra column.
_NON_FINITE_COLUMN = "non_finite_values"


@dataclass(frozen=True)
class Connection:
    """JDBC URL, credentials and maximum number of concurrent write connections."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    writers: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Connection:
        """Read the session's JDBC settings; single-process runs default to in-memory Derby."""
        url = spark.conf.get(URL_SETTING, None)
        if url:
            credentials = (
                spark.conf.get(key, None) for key in (USER_SETTING, PASSWORD_SETTING)
            )
            return cls(url, *credentials)
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        return cls(EMBEDDED_URL)

    @property
    def login(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {key: value for key, value in credentials.items() if value is not None}

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")


class DatabaseSchema:
    """A database schema supporting parallel reads and writes and atomic table replacement."""

    def __init__(self, spark: SparkSession, connection: Connection, name: str) -> None:
        self.spark = spark
        self.connection = connection
        self.name = validate_identifier(name)
        self._options = {
            **connection.login,
            "batchsize": _JDBC_BATCH_SIZE,
            "fetchsize": _JDBC_BATCH_SIZE,
        }
        if connection.is_derby:
            # Prevent Derby from writing a log file to the working directory.
            null_stream_method = "java.io.OutputStream.nullOutputStream"
            spark._jvm.System.setProperty(
                "derby.stream.error.method", null_stream_method
            )

    def create(self) -> None:
        """Create the schema if it does not exist."""
        with self._transaction() as conn:
            schemas = _read_names(conn.getMetaData().getSchemas(), "TABLE_SCHEM")
            if self.name.lower() not in schemas:
                _execute(conn, f"CREATE SCHEMA {self.name}")

    def tables(self) -> set[str]:
        """Return the schema's table names in lowercase."""
        with self._transaction() as conn:
            metadata = conn.getMetaData()
            fold_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            return _read_names(
                metadata.getTables(None, fold_case(self.name), None, None), "TABLE_NAME"
            )

    def replace(self, table: str, df: DataFrame) -> None:
        """Load ``df`` into a staging table, then swap it in within a single transaction.

        Readers see either the old or the new data, and a failed load leaves the old data intact.
        These guarantees require a database with transactional DDL, such as PostgreSQL.
        """
        staging = f"{validate_identifier(table)}_{uuid.uuid4().hex[:8]}"
        try:
            self._load(
                staging, _pack_non_finite(df) if self.connection.is_derby else df
            )
            self._swap(staging, table)
        except Exception:
            if staging.lower() in self.tables():
                with self._transaction() as conn:
                    _execute(conn, f"DROP TABLE {self.name}.{staging}")
            raise

    def _load(self, staging: str, df: DataFrame) -> None:
        """Write ``df`` to the staging table, retrying on a row count mismatch.

        A task that fails just after committing is retried and inserts duplicate rows.
        """
        target = f"{self.name}.{staging}"
        expected_count = df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            writer = df.write.option("numPartitions", self.connection.writers)
            writer.jdbc(self.connection.url, target, "overwrite", self._options)
            if self._row_count(target) == expected_count:
                return
        raise RuntimeError(f"{target} doesn't hold exactly the rows that were sent")

    def _row_count(self, table: str) -> int:
        with self._transaction() as conn, closing(conn.createStatement()) as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result.next()
            return result.getLong(1)

    def _swap(self, staging: str, table: str) -> None:
        exists = table.lower() in self.tables()
        with self._transaction() as conn:
            if exists:
                _execute(conn, f"DROP TABLE {self.name}.{table}")
            if self.connection.is_derby:
                _execute(conn, f"RENAME TABLE {self.name}.{staging} TO {table}")
            else:
                _execute(conn, f"ALTER TABLE {self.name}.{staging} RENAME TO {table}")

    def read(self, table: str) -> DataFrame:
        """Read a small table over a single connection."""
        return self._read(table)

    def read_ranges(
        self, table: str, column: str, lower: int, upper: int, num_partitions: int
    ) -> DataFrame:
        """Read in parallel, range-partitioned by ``column``.

        Rows with null or out-of-bounds values are included.
        """
        return self._read(
            table,
            column=column,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=num_partitions,
        )

    def read_where(self, table: str, predicates: Sequence[str]) -> DataFrame:
        """Read one partition per SQL predicate; each row should match exactly one predicate."""
        return self._read(table, predicates=list(predicates))

    def _read(self, table: str, **partitioning: Any) -> DataFrame:
        source = f"{self.name}.{validate_identifier(table)}"
        df = self.spark.read.jdbc(
            self.connection.url, source, properties=self._options, **partitioning
        )
        return _unpack_non_finite(df) if _NON_FINITE_COLUMN in df.columns else df

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.connection.login.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.connection.url, properties)
        ) as conn:
            conn.setAutoCommit(False)
            try:
                yield conn
                conn.commit()
            except BaseException:
                conn.rollback()
                raise


def validate_identifier(name: str) -> str:
    """Reject identifiers that would need quoting, since they are interpolated into SQL."""
    if not (name.isascii() and name.isidentifier()):
        raise ValueError(f"{name!r} is not a plain SQL identifier")
    return name


def _execute(conn: Any, sql: str) -> None:
    with closing(conn.createStatement()) as statement:
        statement.execute(sql)


def _read_names(result_set: Any, column: str) -> set[str]:
    with closing(result_set):
        return {
            result_set.getString(column).lower() for _ in iter(result_set.next, False)
        }


def _double_columns(df: DataFrame) -> list[str]:
    return [column for column, dtype in df.dtypes if dtype == "double"]


def _pack_non_finite(df: DataFrame) -> DataFrame:
    double_cols = _double_columns(df)
    if not double_cols:
        return df
    non_finite = [
        F.when(~is_finite(column), F.col(column)).alias(column)
        for column in double_cols
    ]
    packed = F.when(
        F.coalesce(*non_finite).isNotNull(), F.to_json(F.struct(*non_finite))
    )
    return df.withColumns(
        {
            _NON_FINITE_COLUMN: packed,
            **{column: finite_or_null(column) for column in double_cols},
        }
    )


def _unpack_non_finite(df: DataFrame) -> DataFrame:
    restored_cols = {
        column: F.coalesce(
            column, F.get_json_object(_NON_FINITE_COLUMN, f"$.{column}").cast("double")
        )
        for column in _double_columns(df)
    }
    return df.withColumns(restored_cols).drop(_NON_FINITE_COLUMN)
