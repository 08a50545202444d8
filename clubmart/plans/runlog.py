"""Run log and error log for mart loads."""

import traceback

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from clubmart.functions.text import literal
from clubmart.plans.errors import MartError
from clubmart.sources.schemas import SCHEMAS
from clubmart.sources.tables import VersionedTable

RUNNING = "Running"
COMPLETED = "Completed"
FAILED_STATUS = "Procedure Failed"

ERROR_SCHEMA = """
    log_key bigint, logged_at timestamp, error_number int, error_severity int, error_state int,
    error_procedure string, error_line int, error_message string"""

# The warehouse's error message format, and its severity and state for user-correctable errors.
ERROR_MESSAGE_TEMPLATE = "For LogTaskControlFlowKey: {run_key} - {cause}"
ERROR_SEVERITY = 16
ERROR_STATE = 1


def format_error(error: BaseException) -> str:
    """Format an exception for the logs, stripping any JVM stack trace."""
    return f"{type(error).__name__}: {error}".partition("\n\tat ")[0]


class RunLog:
    """Two small audit tables: ``runs`` has one row per run, and ``errors`` one per failure."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.runs = VersionedTable(spark, f"{root}/load_runs", SCHEMAS["load_runs"])
        self.errors = VersionedTable(spark, f"{root}/load_errors", ERROR_SCHEMA)

    def is_completed(self, run_key: int) -> bool:
        """Return whether the run has completed and published its mart."""
        completed_runs = self.runs.read().filter(
            f"log_key = {run_key:d} AND load_status = '{COMPLETED}'"
        )
        return not completed_runs.isEmpty()

    def open_run(self, run_key: int | None = None) -> int:
        """Insert a run record, unless a scheduler already has, and return its key.

        ``run_key`` defaults to the next available key.
        """
        base = self.runs.version()
        runs = self.runs.read(base)
        if run_key is None:
            run_key = runs.selectExpr("coalesce(max(log_key), 0) + 1").first()[0]
        elif not runs.filter(f"log_key = {run_key:d}").isEmpty():
            return run_key
        new_run = self._one_row(log_key=run_key, load_status=RUNNING)
        new_run = new_run.withColumn("start_time", expr("current_timestamp()"))
        self.runs.publish(
            self.runs.stage(runs.unionByName(new_run, allowMissingColumns=True), base)
        )
        return run_key

    def close_run(
        self, run_key: int, mart_row_count: int, error: Exception | None = None
    ) -> None:
        """Update an open run's record with its outcome.

        ``rows_inserted`` holds the mart's total row count. Error messages are appended with a
        ``|`` delimiter.
        """
        base = self.runs.version()
        runs = self.runs.read(base)
        run_filter = f"log_key = {run_key:d}"
        message = literal(format_error(error) if error else "")
        outcome = {
            "end_time": "current_timestamp()",
            "rows_from_source": 0,
            "rows_inserted": mart_row_count,
            "rows_failed": 0,
            "load_status": literal(FAILED_STATUS if error else COMPLETED),
            "error_message": f"concat(coalesce(error_message, ''), '|', {message})",
        }
        updates = {
            name: expr(f"if({run_filter}, {value}, {name})")
            for name, value in outcome.items()
        }
        self.runs.publish(self.runs.stage(runs.withColumns(updates), base))

    def add_error(self, run_key: int, job: str, error: Exception) -> None:
        """Append one row to the error log."""
        frames = traceback.extract_tb(error.__traceback__)
        error_df = self._one_row(
            log_key=run_key,
            error_number=(
                error.number if isinstance(error, MartError) else MartError.number
            ),
            error_severity=ERROR_SEVERITY,
            error_state=ERROR_STATE,
            error_procedure=job,
            error_line=frames[-1].lineno if frames else None,
            error_message=ERROR_MESSAGE_TEMPLATE.format(
                run_key=run_key, cause=format_error(error)
            ),
        )
        self.errors.append(error_df.selectExpr("*", "current_timestamp() AS logged_at"))

    def _one_row(self, **values: object) -> DataFrame:
        columns = {name: lit(value) for name, value in values.items()}
        return self._spark.range(0, 1, numPartitions=1).withColumns(columns).drop("id")
