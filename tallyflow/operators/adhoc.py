"""Read-only SQL for analysts."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

_ANALYST_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.runSQLOnFiles": "false",
}
_CATALOG_QUERY_PATTERN = re.compile(r"\s*(show|desc|describe)\s", re.IGNORECASE)
_EXPLAIN_PATTERN = re.compile(
    r"\A\s*explain\s+((extended|formatted|cost)\s)?", re.IGNORECASE
)
_CODE_EXECUTION_PATTERN = re.compile(
    r'"class":"[\w.]+\.(ScriptTransformation|CallMethodViaReflection|TryReflect)"'
)


class StatementNotAllowedError(ValueError):
    """Raised when a statement is not a read-only query."""


class SqlSession:
    """Runs read-only queries over the tables that `load_tables` loads into an isolated Spark session.

    The session inherits the caller's configuration but has its own temp views, so analysts cannot see or replace
    each other's tables from any thread. Writes, configuration changes, reads of files by path and calls
    to scripts or Java methods are rejected. Tables in a shared metastore remain readable.
    """

    def __init__(
        self,
        spark: SparkSession,
        load_tables: Callable[[SparkSession], Mapping[str, DataFrame]],
    ):
        self._spark = spark.newSession()
        inherited_conf = self._spark.conf.getAll
        for key, value in (spark.conf.getAll | _ANALYST_SETTINGS).items():
            if inherited_conf.get(key) != value:
                self._spark.conf.set(key, value)
        for name, df in load_tables(self._spark).items():
            df.createTempView(name)

    def run(
        self, statement: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Execute a statement with timestamps in UTC. `:name` markers are bound as parameters, not interpolated."""
        arguments = dict(parameters) if parameters else None
        if _CATALOG_QUERY_PATTERN.match(statement):
            return self._spark.sql(statement, arguments)
        result = self._query(_EXPLAIN_PATTERN.sub("", statement), arguments)
        return (
            self._spark.sql(statement, arguments)
            if _EXPLAIN_PATTERN.match(statement)
            else result
        )

    def _query(self, statement: str, arguments: dict | None) -> DataFrame:
        # Spark executes commands eagerly, so validate first with DESCRIBE QUERY, which accepts only queries.
        try:
            self._spark.sql(f"DESCRIBE QUERY {statement}", arguments)
        except ParseException as error:
            raise StatementNotAllowedError(
                f"not a single read-only query: {error}"
            ) from error
        result = self._spark.sql(statement, arguments)
        if _CODE_EXECUTION_PATTERN.search(
            result._jdf.queryExecution().analyzed().toJSON()
        ):
            raise StatementNotAllowedError(
                "queries may not call scripts or Java methods"
            )
        return result
