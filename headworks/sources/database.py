"""Optional JDBC export of tables, for tools that query a relational database.

Every ``spark.headworks.jdbc.<option>`` setting is passed to Spark's JDBC writer. The export is skipped if
``url`` is not set.
"""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.headworks.jdbc."

# numPartitions limits the number of concurrent connections that a large cluster opens.
_DEFAULT_OPTIONS = {"batchsize": "5000", "numPartitions": "16"}

# JDBC drivers report an unreachable server with one of these exceptions or SQLSTATE codes in the cause chain.
_NETWORK_ERRORS = (
    "ConnectException",
    "NoRouteToHostException",
    "SocketTimeoutException",
    "UnknownHostException",
)
_LINK_FAILURE_STATES = ("08006", "08S01")


def _configured_options(spark: SparkSession) -> dict[str, str]:
    if not spark.conf.get(SETTINGS_PREFIX + "url", None):
        return {}
    return {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }


def _is_connection_failure(error: Py4JJavaError | PySparkException) -> bool:
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        sql_state = cause.getSQLState() if "getSQLState" in dir(cause) else None
        if (
            cause.getClass().getSimpleName() in _NETWORK_ERRORS
            or sql_state in _LINK_FAILURE_STATES
        ):
            return True
        cause = cause.getCause()
    return False


def _is_reachable(spark: SparkSession, options: dict[str, str]) -> bool:
    """Whether the server answers. Any other fault, such as a wrong password, is left for the write to report."""
    try:
        spark.read.format("jdbc").options(**options, query="SELECT 1 AS alive").load()
    except (Py4JJavaError, PySparkException) as error:
        if _is_connection_failure(error):
            log.warning(
                "The database cannot be reached: %s",
                " ".join(str(error).splitlines()[:2]),
            )
            return False
    return True


def replace_database_table(name: str, df: DataFrame) -> bool:
    """Overwrite a table in the configured database and return whether it was written.

    An unreachable database is skipped with a warning, since the files are the primary output.
    Any other failure raises, such as a wrong password, a missing driver or an interrupted write.
    """
    options = _configured_options(df.sparkSession)
    if not options or not _is_reachable(df.sparkSession, options):
        return False
    df.write.save(
        format="jdbc",
        mode="overwrite",
        **{**_DEFAULT_OPTIONS, **options, "dbtable": name},
    )
    return True
