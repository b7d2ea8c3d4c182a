"""Parquet streaming sources and helpers for starting the queries that consume them."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from crewload.schema import TABLES
from crewload.sources.files import Folder, get_overwrite_writer
from crewload.sources.tables import OPTIONAL_COLUMNS, read_table
from crewload.sources.versioned import VersionedTable

# Per-type sentinels that never occur in real data, used as defaults when a file lacks a column.
_MISSING_COLUMN_SENTINELS = {
    "long": "-9223372036854775783L",
    "integer": "-2147483629",
    "string": "'\ufdd0absent'",
    "binary": "X'EFB790'",
    "date": "DATE '1583-07-19'",
    "timestamp_ntz": "TIMESTAMP_NTZ '1901-07-19 01:02:03.456789'",
    "decimal": "-98765432.1987BD",
}


def read_feed(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of ``table``.

    A missing required column is not read as nulls; it fails the batch with an error naming the
    file and the column. The job can resume once the file is replaced with a complete one.
    """
    schema, missing_checks = StructType(), []
    for field in TABLES[table]:
        if field.name in OPTIONAL_COLUMNS.get(table, ()):
            schema.add(field)
        else:
            sentinel = _MISSING_COLUMN_SENTINELS[field.dataType.typeName()]
            schema.add(
                field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel}
            )
            missing_checks.append(
                F.when(F.col(field.name) == F.expr(sentinel), field.name)
            )
    missing_column = F.coalesce(*missing_checks)
    message = F.concat(
        "_metadata.file_path", F.lit(" lacks the required column "), missing_column
    )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A generator blocks predicate pushdown, which could otherwise skip a file before validation.
    validated = F.when(missing_column.isNull(), F.array(F.struct(*schema.names)))
    rows = F.inline(
        validated.otherwise(F.raise_error(message)).cast(ArrayType(TABLES[table]))
    )
    return reader.parquet(input_dir).select(rows)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, output: str, num_batches: int
) -> DataFrame:
    """Replay a stored table as a stream of about ``num_batches`` micro-batches to backfill a job.

    Rows are copied unchanged to ``output/landing/<table>``, where new files can be added later.
    The copy runs only once, so a resumed job sees the files recorded in its checkpoint.
    """
    if num_batches < 1:
        raise ValueError(f"the number of batches must be positive, not {num_batches}")
    landing = Folder(spark, f"{output}/landing")
    if not landing.holds(f"_{table}_copied"):
        df = read_table(spark, data_dir, table)
        rows_per_file = ceil(df.count() / num_batches)
        writer = get_overwrite_writer(df, landing / table).option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(landing / table)
        landing.write_text(f"_{table}_copied")
    num_files = spark.read.format("binaryFile").load(landing / table).count()
    return read_feed(spark, landing / table, table, ceil(num_files / num_batches))


def start(
    writer: DataStreamWriter, output: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query checkpointed at ``output/_checkpoint``.

    ``trigger_interval`` is a processing-time interval such as ``"1 minute"``. Without one, the
    query processes all available input and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_versioned_stream(
    stream_df: DataFrame,
    write_batch: Callable[[int, DataFrame], None],
    commit_table: VersionedTable,
    output: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each batch of updates to ``write_batch`` as table version 1, 2, ...

    After a failure Spark replays the last batch, which must be fully consumed to advance the state
    store. ``commit_table`` is the table that ``write_batch`` commits last, from the whole batch.
    If it already has the version, the batch is consumed without being written again.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if commit_table.has(batch_id + 1):
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_id + 1, batch_df)

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        output,
        trigger_interval,
    )
