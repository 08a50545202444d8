"""Read, write and ingest CSV extracts of the booking system's events."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from clubmart.ingest.landing import Landing
from clubmart.measures.periods import join_calendar
from clubmart.sources.schemas import SCHEMAS
from clubmart.sources.warehouse import Warehouse

# Quotes are escaped by doubling. An unquoted empty field is null; a quoted one is an empty string.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Notes can contain newlines and multiline CSV files are not splittable, so cap the file size.
MAX_ROWS_PER_EXTRACT = 1_000_000


def write_event_extracts(events_df: DataFrame, path: str) -> None:
    """Write events losslessly to CSV files in a new directory."""
    events_df.write.options(**CSV_DIALECT, maxRecordsPerFile=MAX_ROWS_PER_EXTRACT).csv(
        path
    )


def read_event_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Read extracts with the declared schema, failing on a header mismatch or malformed field."""
    # Spark reads the nullValue string as null even when quoted, so use a random sentinel that
    # will not match any note. Unquoted empty fields are still read as null.
    return (
        spark.read.schema(SCHEMAS["club_events"])
        .options(**CSV_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex)
        .csv(path, enforceSchema=False, mode="FAILFAST")
    )


def land_events(warehouse: Warehouse, events_df: DataFrame, path: str) -> Landing:
    """Append new events to the table at ``path``, quarantining those with an unknown date or club.

    Rows are deduplicated on ``event_key``, so extracts can overlap or be redelivered.
    """
    schema = f"{SCHEMAS['club_events']}, outcome string"
    landing = Landing(warehouse.spark, path, schema, is_sound="outcome = 'landed'")
    new_events_df = events_df.dropDuplicates(["event_key"]).join(
        landing.all_rows().select("event_key"), "event_key", "left_anti"
    )
    clubs_df = warehouse.table("clubs").selectExpr("location_key", "true AS has_club")
    landing.append(
        join_calendar(warehouse, new_events_df, "start_time_key", how="left")
        .join(clubs_df, "location_key", "left")
        .selectExpr(
            "*",
            """CASE WHEN day IS NULL THEN 'bad_date'
                    WHEN has_club IS NULL THEN 'bad_club'
                    ELSE 'landed' END AS outcome""",
        )
    )
    return landing
