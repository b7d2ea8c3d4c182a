"""Read tables with schema validation and write results."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from crewload.functions.text import quoted
from crewload.operators.calendar import YEAR_2023, Calendar
from crewload.operators.skew import estimate_num_partitions
from crewload.operators.staffing import Staffing
from crewload.schema import (
    OPTIONAL_ALLOCATION_COLUMNS,
    PERIOD_COLUMNS,
    TABLES,
    InputError,
)
from crewload.session import run_concurrently
from crewload.sources.files import get_overwrite_writer

Writer = Callable[[DataFrame, str], DataFrame]

# Maps each declared type to the source types that can be cast to it unambiguously.
_CONVERTIBLE_TYPES = {
    DateType: (TimestampType, TimestampNTZType),
    TimestampNTZType: (TimestampType,),
    DecimalType: (NumericType,),
    LongType: (IntegralType,),
    IntegerType: (IntegralType,),
}
OPTIONAL_COLUMNS = dict.fromkeys(
    ("allocations", "allocation_changes"), OPTIONAL_ALLOCATION_COLUMNS
)

# RFC 4180 quoting, with text preserved verbatim.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _cast_column(field: StructField, source_type: DataType, table_name: str) -> Column:
    if not isinstance(
        source_type, (NullType, *_CONVERTIBLE_TYPES.get(type(field.dataType), ()))
    ):
        raise InputError(
            f"{table_name}.{field.name} is {source_type.simpleString()}, not {field.dataType.simpleString()}"
        )
    value = F.col(field.name)
    if isinstance(source_type, FloatType | DoubleType):
        value = F.when(~F.isnan(value), value)
    return value.cast(field.dataType)


def conform_to_schema(
    rows: DataFrame,
    schema: StructType,
    table_name: str,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Validate ``rows`` against ``schema`` and cast columns to the declared types.

    Timestamps in date columns are truncated, NaN becomes null, and missing ``optional_columns``
    are added as null. Extra columns are kept unchanged after the declared ones.
    """
    source_types = {field.name: field.dataType for field in rows.schema}
    missing_columns = [
        name
        for name in schema.names
        if name not in source_types and name not in optional_columns
    ]
    if missing_columns:
        raise InputError(
            f"{table_name} lacks the required columns {', '.join(missing_columns)}"
        )

    def conform_column(field: StructField) -> Column | str:
        if field.name not in source_types:
            return F.lit(None).cast(field.dataType).alias(field.name)
        if source_types[field.name] == field.dataType:
            return field.name
        return _cast_column(field, source_types[field.name], table_name).alias(
            field.name
        )

    if list(source_types.items()) == [(field.name, field.dataType) for field in schema]:
        return rows
    extra_columns = (quoted(name) for name in source_types if name not in schema.names)
    return rows.select(*map(conform_column, schema), *extra_columns)


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a declared table from an arbitrary Parquet path.

    The file schema is validated rather than overridden, because a reader with an explicit schema
    silently fills missing columns with nulls.
    """
    return conform_to_schema(
        spark.read.parquet(path),
        TABLES[table_name],
        table_name,
        OPTIONAL_COLUMNS.get(table_name, ()),
    )


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a declared table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def read_staffing(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> Staffing:
    """Read the employees and allocations tables from ``data_dir``."""
    employees_df = read_table(spark, data_dir, "employees")
    return Staffing(employees_df, read_table(spark, data_dir, "allocations"), calendar)


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the employee and allocation change feeds from ``data_dir``."""
    employee_changes_df = read_table(spark, data_dir, "employee_changes")
    return employee_changes_df, read_table(spark, data_dir, "allocation_changes")


def write_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with ``rows`` as Parquet and read the result back."""
    get_overwrite_writer(rows, folder).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _serialize_nested_columns(rows: DataFrame) -> DataFrame:
    """Serialize nested columns to JSON, since spreadsheet cells cannot hold nested values."""
    nested_types = MapType | ArrayType | StructType
    nested_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, nested_types)
    ]
    return rows.withColumns({name: F.to_json(quoted(name)) for name in nested_columns})


def write_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with ``rows`` as CSV with headers and read the result back."""
    serialized_df = _serialize_nested_columns(rows)
    get_overwrite_writer(serialized_df, folder).options(**_CSV_OPTIONS).csv(folder)
    # With the default nullValue, the reader cannot distinguish an empty string from null.
    reader = rows.sparkSession.read.schema(serialized_df.schema).options(
        **_CSV_OPTIONS, nullValue="\0"
    )
    return reader.csv(folder)


def write_tables(
    tables: dict[str, DataFrame], output: str, write: Writer = write_parquet
) -> dict[str, DataFrame]:
    """Write the tables concurrently to ``output/<name>`` and return the written tables by name."""
    spark = next(iter(tables.values())).sparkSession
    writes = (partial(write, df, f"{output}/{name}") for name, df in tables.items())
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))


def write_by_period(
    rows: DataFrame, folder: str, keep_other_periods: bool = False, count: int = 0
) -> None:
    """Write ``rows`` partitioned by period, so each period can be read or overwritten separately.

    Rebalancing writes a small period to one file and splits a large one across tasks. If ``count``
    is large enough for multiple tasks, the shuffle is skipped: each task writes a file per period.
    """
    if estimate_num_partitions(count) > 1:
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        output_df = rows.coalesce(max(estimate_num_partitions(count), parallelism))
    else:
        output_df = rows.hint("rebalance", *PERIOD_COLUMNS)
    (
        get_overwrite_writer(output_df, folder)
        .option("partitionOverwriteMode", "dynamic" if keep_other_periods else "static")
        .partitionBy(*PERIOD_COLUMNS)
        .parquet(folder)
    )


def read_by_period(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a table written by :func:`write_by_period`. Period filters prune partitions."""
    return spark.read.schema(schema).parquet(folder).select(*map(quoted, schema.names))
