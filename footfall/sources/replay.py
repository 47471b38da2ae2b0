"""Restore archived tables to files so that file-based jobs can reprocess them."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from footfall.functions.times import epoch_second
from footfall.sinks.files import Location
from footfall.sinks.scratch import ManagedFolder
from footfall.sources.csv_exports import HEADER

# Makes the CSV writer output a single column verbatim. Lines never contain a newline, so using it
# for every special character ensures that nothing is quoted or escaped.
_VERBATIM_CSV_OPTIONS = {
    **dict.fromkeys(("sep", "quote", "escape", "comment"), "\n"),
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def restore_exports(lines_df: DataFrame, folder: Location) -> None:
    """Write the line archive to the new ``folder`` as CSV files in ``export=<name>/`` partitions.

    Each task writes its own lines with the standard header. An export may therefore span several
    files, but this avoids a shuffle and no single task has to write a whole large export.
    """
    data_lines_df = (
        lines_df.filter(col("line_no") != 1)
        .select("file_name", "line")
        .toDF("export", HEADER)
    )
    data_lines_df.write.partitionBy("export").options(**_VERBATIM_CSV_OPTIONS).csv(
        folder.path, header=True
    )


def with_export_name(lines_df: DataFrame) -> DataFrame:
    """Add ``file_name``: the export name for restored files, otherwise the source file name."""

    def unescape(text: Column) -> Column:
        decoded = url_decode(replace(text, lit("+"), lit("%2B")))
        return when(text.contains("%"), decoded).otherwise(text)

    uri = col("_metadata.file_path")
    folder = col("_folder")
    file_name = col("file_name")
    path_parts_df = lines_df.withColumns(
        {
            "_folder": substring_index(substring_index(uri, "/", -2), "/", 1),
            "file_name": substring_index(uri, "/", -1),
        }
    )
    # Partition values are escaped twice: once in the folder name and again in the URI.
    partition_value = unescape(unescape(substr(folder, lit(len("export=") + 1))))
    export_name = (
        when(folder == "export=__HIVE_DEFAULT_PARTITION__", "")
        .when(folder.startswith("export="), partition_value)
        .otherwise(unescape(file_name))
    )
    return path_parts_df.withColumn("file_name", export_name).drop("_folder")


def replay_feed(
    feed_df: DataFrame, inbox: Location, num_batches: int
) -> Iterator[Location]:
    """Replay an archived feed into ``inbox`` in arrival order, yielding each batch's location.

    Batches cover equal intervals of ``received_at``, and each is published with a single rename.
    """
    received_epoch = epoch_second(col("received_at"))
    min_epoch, max_epoch = feed_df.agg(
        F.min(received_epoch), F.max(received_epoch)
    ).first()
    if min_epoch is None:
        return
    batch_index = floor(
        (received_epoch - min_epoch) * num_batches / (max_epoch - min_epoch + 1)
    )
    if len(feed_df.inputFiles()) < inbox.spark.sparkContext.defaultParallelism:
        # Too few files would leave most cores idle in every micro-batch that reads them.
        feed_df = feed_df.repartition("arrival_id")
    staging_folder = ManagedFolder(inbox, "_waiting")
    feed_df.withColumn("instalment", batch_index).write.partitionBy(
        "instalment"
    ).parquet(staging_folder.path)
    for index in range(num_batches):
        source = staging_folder / f"instalment={index}"
        target = inbox / f"instalment-{index}"
        if source.exists():
            source.move_to(target)
            yield target
    staging_folder.remove()
