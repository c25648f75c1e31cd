"""Writers: tables by format, single delimited files, Parquet, text reports and
lineage-cutting checkpoints.

Single-file outputs are made with ``repartition(1)`` rather than ``coalesce(1)``,
so that the work upstream of the write keeps its parallelism and only the final
write runs in one task.  Ordered ones are sorted by many tasks and checkpointed, and
the last task copies them part after part.  Rows from :func:`save_rows` need no work any more: with
``saved`` the writers read their files directly, without a shuffle.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabml.session import fresh_folder


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _one_partition(df: DataFrame, order_by: Sequence[str] | None, saved: bool = False) -> DataFrame:
    if order_by:
        return cut_lineage(df.orderBy(*order_by)).coalesce(1)
    return df.coalesce(1) if saved else df.repartition(1)


def sink_table(df: DataFrame, path: str, fmt: str = "parquet", partitions: int = 128,
               options: dict[str, str] | None = None, mode: str = "overwrite", saved: bool = False) -> None:
    """Write ``df`` in format ``fmt``, replacing the folder, in at most ``partitions``
    files (0 means no limit).

    A rebalancing shuffle lets adaptive execution size the output partitions
    from the data (no tiny files for a small table), and the stage computing
    ``df`` keeps its own parallelism; the coalesce after it only caps the
    number of written files.
    """
    out = df if saved else df.hint("rebalance")
    if partitions > 0:
        out = out.coalesce(partitions)
    out.write.mode(mode).format(fmt).options(**(options or {})).save(path)


def sink_single_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite",
                    order_by: Sequence[str] | None = None,
                    options: dict[str, str] | None = None, saved: bool = False) -> None:
    """Write ``df`` as one delimited file with a header row.

    Quotes inside values are escaped by doubling and surrounding white space is
    kept, so text with line breaks, commas and quotes reads back unchanged with
    ``multiLine`` and ``escape='"'``.
    """
    opts = {"header": "true", "sep": sep, "escape": '"',
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    opts.update(options or {})
    _one_partition(df, order_by, saved).write.mode(mode).options(**opts).csv(path)


def sink_tsv(df: DataFrame, path: str, order_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as one tab-separated file with a header; fail if ``path`` exists."""
    sink_single_csv(df, path, sep="\t", mode="errorifexists", order_by=order_by)


def sink_parquet(df: DataFrame, path: str, single_file: bool = False,
                 mode: str = "overwrite", saved: bool = False) -> None:
    """Write Parquet, vector columns included; optionally as one file."""
    (_one_partition(df, None, saved) if single_file else df).write.mode(mode).parquet(path)


def sink_text_report(spark: SparkSession, lines: Sequence[str], path: str | None) -> bool:
    """Write report lines, in order, as one text file.  Writes nothing and returns
    False when ``path`` is blank."""
    if path is None or not str(path).strip():
        return False
    schema = StructType([StructField("value", StringType(), False)])
    df = spark.createDataFrame([(str(x),) for x in lines], schema)
    df.repartition(1).write.mode("overwrite").text(path)
    return True


def report_lines_frame(lines: DataFrame, order_col: str, text_col: str, path: str | None) -> bool:
    """Write the distributed report lines ``text_col`` ordered by ``order_col`` as one
    text file; nothing when ``path`` is blank."""
    if path is None or not str(path).strip():
        return False
    _one_partition(lines.select(order_col, text_col), [order_col]).select(
        F.col(text_col).alias("value")
    ).write.mode("overwrite").text(path)
    return True


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the session's checkpoint folder and continue from it.

    The rows are cached while the checkpoint is written, so the plan runs once
    (a reliable checkpoint alone computes it twice: once to count, once to
    write).  Partitioning and row order are kept exactly, and the cache is
    released once the files are written.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """``df``, saved once and hinted for broadcast only if it has at most ``max_rows`` rows."""
    saved = cut_lineage(df)
    return F.broadcast(saved) if saved.count() <= max_rows else saved


def checkpoint_table(df: DataFrame, out_path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new folder ``<out_path>/dfCp<millis>`` and continue from the copy.

    ``fmt`` is ``parquet`` or ``json`` (anything else uses the session's default
    source).  The copy is read back with the original schema, so later steps
    read the saved files, not the original plan, and the folder can be reopened
    after a restart.
    """
    spark = df.sparkSession
    millis = int(time.time() * 1000)
    folder = f"{out_path.rstrip('/')}/dfCp{millis}"
    while _path_exists(spark, folder):
        millis += 1
        folder = f"{out_path.rstrip('/')}/dfCp{millis}"
    if fmt in ("parquet", "json"):
        df.write.mode("errorifexists").format(fmt).save(folder)
        return spark.read.schema(df.schema).format(fmt).load(folder)
    df.write.mode("errorifexists").save(folder)
    return spark.read.schema(df.schema).load(folder)


def save_rows(df: DataFrame) -> DataFrame:
    """Save wide rows as Parquet under the checkpoint folder and continue from the copy.

    Columns are compressed there, so repeated texts take far less room than in
    :func:`cut_lineage`, which keeps partitions and row order instead.
    """
    path = fresh_folder(df.sparkSession, "rows")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
