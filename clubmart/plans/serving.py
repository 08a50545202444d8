"""The mart's serving layer: catalog table, reporting view and dashboard export."""

from pyspark.sql import DataFrame, SparkSession

from clubmart.plans.rows import parse_measure_column
from clubmart.plans.store import create_store_from_warehouse
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import get_shuffle_partitions, resolve_work_dir
from clubmart.sources.schemas import MEASURE_COLUMNS
from clubmart.sources.tables import VersionedTable
from clubmart.sources.warehouse import Dirs, Warehouse

EXPORT_SCHEMA = """
    mart_key bigint, segment string, measure_name string, club_number string, first_day date,
    measure_value int"""


def export_long_format(mart: DataFrame, path: str) -> VersionedTable:
    """Unpivot the mart's measures and publish the result to ``path``, partitioned by month."""
    spark = mart.sparkSession
    stack_args = ", ".join(
        "'{}', '{}', {}".format(*parse_measure_column(name), name)
        for name in MEASURE_COLUMNS
    )
    # Range partitioning keeps the file count per month low while still splitting large months
    # across tasks. The shuffle runs before the unpivot multiplies the rows.
    long_df = mart.repartitionByRange(
        get_shuffle_partitions(spark), "first_day", "mart_key"
    ).selectExpr(
        "*",
        f"stack({len(MEASURE_COLUMNS)}, {stack_args}) AS (segment, measure_name, measure_value)",
    )
    export_table = VersionedTable(spark, path, EXPORT_SCHEMA, partition_by="first_day")
    export_table.replace(long_df)
    return export_table


def _describe_catalog_object(spark: SparkSession, kind: str, name: str) -> DataFrame:
    """Return a catalog object's column metadata along with its row count."""
    df = spark.table(name)
    columns = []
    for position, field in enumerate(df.schema, start=1):
        default = (
            field.metadata.get("CURRENT_DEFAULT", "NULL") if kind == "table" else "NULL"
        )
        columns.append(
            f"{position}, '{field.name}', '{field.dataType.simpleString()}', int({default})"
        )
    return df.selectExpr("count(*) AS row_count").selectExpr(
        f"'{kind}' AS object_kind",
        f"""stack({len(columns)}, {", ".join(columns)})
            AS (column_position, column_name, data_type, default_value)""",
        "row_count",
    )


def mart_deploy(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Deploy the mart table and view over a populated mart, and describe the resulting objects.

    Returns one row per column of each object, with its type, default and the object's row count.
    ``table_name`` defaults to a name derived from the directory, to avoid dropping another mart.
    """
    store = create_store_from_warehouse(
        Warehouse(spark, data_dir, rules), work_dir, table_name
    )
    store.deploy()
    table_metadata = _describe_catalog_object(spark, "table", store.table_name)
    return table_metadata.union(
        _describe_catalog_object(spark, "view", store.view_name)
    )


def mart_report_view(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Publish the stored mart and return its reporting view, which omits key and audit columns."""
    store = create_store_from_warehouse(
        Warehouse(spark, data_dir, rules), work_dir, table_name
    )
    return spark.table(store.view_name)


def mart_long_export(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Export the stored mart for dashboards: one row per club-month, segment and measure.

    Null and zero values are retained so the wide mart can be reconstructed. Exporting to the same
    ``work_dir`` overwrites the previous export.
    """
    mart = Warehouse(spark, data_dir, rules).table("stored_mart")
    return export_long_format(
        mart, f"{resolve_work_dir(spark, work_dir)}/long_export"
    ).read()
