"""Read and write relational database tables over JDBC."""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cupcast.session import is_local_mode

URL_SETTING = "spark.cupcast.jdbc.url"

SHARD_COLUMN = "shard"
NUM_SHARDS = 1024

SPARK_JDBC = "org.apache.spark.sql.execution.datasources.jdbc"
DERBY_DROPPED_STATE = "08006"


@dataclass(frozen=True)
class Database:
    """A JDBC database. `properties` holds the user, the password and Spark's JDBC options.

    Each connection commits independently, so a failed write may leave partial data.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def replace(self, table: str, df: DataFrame) -> None:
        """Drop `table` if it exists, and create it from `df`."""
        self._write(table, df, "overwrite")

    def append(self, table: str, df: DataFrame) -> None:
        """Append `df` to `table`. The database populates any columns missing from `df`."""
        self._write(table, df, "append")

    def read(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str,
        bounds: range | None = None,
    ) -> DataFrame:
        """Read a full table in parallel, with one range of `partition_column` per connection.

        `bounds` should cover most values; it sets the partition ranges but does not filter rows.
        If omitted, the column's minimum and maximum are queried from the database.
        """
        if bounds is None:
            column = self._dialect(spark).quoteIdentifier(partition_column)
            bounds_query = (
                f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}"
            )
            low, high = self.query(spark, bounds_query).first()
            bounds = range(low or 0, high or 0)
        return spark.read.jdbc(
            self.url,
            table,
            column=partition_column,
            lowerBound=bounds.start,
            upperBound=bounds.stop,
            numPartitions=self.connections,
            properties=dict(self.properties),
        )

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Push `sql` down to the database and read the result over a single connection."""
        return (
            spark.read.format("jdbc")
            .options(url=self.url, query=sql, **self.properties)
            .load()
        )

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator["Transaction"]:
        """Open a transaction that commits when the context exits and rolls back on error."""
        jvm = spark._jvm
        options = getattr(jvm, f"{SPARK_JDBC}.JDBCOptions")(
            self.url, "none", jvm.PythonUtils.toScalaMap(dict(self.properties))
        )
        dialect = self._dialect(spark)
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(spark, connection, dialect)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        options = {"batchsize": "10000", **self.properties}
        df.repartition(self.connections).write.jdbc(self.url, table, mode, options)


@dataclass(frozen=True)
class Transaction:
    """An open connection and its Spark JDBC dialect."""

    spark: SparkSession
    connection: JavaObject
    dialect: JavaObject

    def execute(self, sql: str, *parameters: str | int) -> None:
        with closing(self.connection.prepareStatement(sql)) as statement:
            for position, value in enumerate(parameters, 1):
                statement.setObject(position, value)
            statement.executeUpdate()

    def drop_if_exists(self, table: str) -> None:
        metadata = self.connection.getMetaData()
        name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
        with closing(
            metadata.getTables(None, self.connection.getSchema(), name, None)
        ) as tables:
            exists = tables.next()
        if exists:
            self.execute(f"DROP TABLE {table}")

    def quoted(self, column: str) -> str:
        return self.dialect.quoteIdentifier(column)

    def type_name(self, data_type: DataType) -> str:
        jvm_type = self.spark._jsparkSession.parseDataType(data_type.json())
        jdbc_utils = getattr(self.spark._jvm, f"{SPARK_JDBC}.JdbcUtils")
        return jdbc_utils.getJdbcType(jvm_type, self.dialect).databaseTypeDefinition()


def with_shard(df: DataFrame) -> DataFrame:
    """Add an evenly distributed `shard` in [0, NUM_SHARDS) to partition reads of keyless tables."""
    return df.withColumn(
        SHARD_COLUMN, (F.monotonically_increasing_id() % NUM_SHARDS).cast("int")
    )


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by `spark.cupcast.jdbc.url`.

    If unset, a local session falls back to an in-memory Derby database, dropped on context exit.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        yield Database(url)
        return
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach"
        )
    java = spark._jvm.java
    # Derby would otherwise write a log file to the working directory.
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    derby_url = f"jdbc:derby:memory:cupcast{uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{derby_url};create=true").close()
    try:
        yield Database(derby_url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{derby_url};drop=true")
        except Py4JJavaError as error:
            # Derby reports a successful drop as an exception.
            if error.java_exception.getSQLState() != DERBY_DROPPED_STATE:
                raise
