"""Text logs for online runs, with exactly one up-to-date line per step.

A run's log consists of the files ``run=<id>/part-<page>.txt`` in file name order. When a late batch changes some
steps, only the affected pages are rewritten, and each is replaced atomically.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit

from emberfit.functions.numeric import integer_divide
from emberfit.operators.shards import consecutive_groups
from emberfit.sources import files, raw_files
from emberfit.sources.text_logs import format_step_message
from emberfit.workspace import force_evaluation

PAGE_STEPS = 10_000

_OWNERSHIP_MARKER = "_RUN_LOGS"
_STEP_KEY = ["run_id", "global_step"]
_PAGE_KEY = ["run_id", "page"]


def _format_log_lines(steps: DataFrame) -> DataFrame:
    line = concat(
        expr("concat('run: ', run_id, ', ')"), format_step_message(), lit("\n")
    ).cast("binary")
    return steps.select(
        *_STEP_KEY,
        integer_divide(col("global_step") - 1, PAGE_STEPS).alias("page"),
        line.alias("line"),
    )


class RunLogs:
    """Maintains run logs in a folder. Rejects a folder of unrelated files to avoid overwriting them."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = files.qualify_path(spark, folder)
        if not files.exists(spark, f"{folder}/{_OWNERSHIP_MARKER}"):
            if files.glob_paths(spark, folder, "*"):
                raise FileExistsError(f"{folder} holds other files than run logs")
            files.write_text(spark, f"{folder}/{_OWNERSHIP_MARKER}", "")

    def update(self, updates_df: DataFrame, existing_df: DataFrame) -> None:
        """Upsert log lines for the steps in ``updates_df``, given their runs' steps in ``existing_df``. Idempotent."""
        folder = self._folder
        new_df = _format_log_lines(updates_df)
        unchanged_df = (
            _format_log_lines(existing_df)
            .join(new_df.select(*_PAGE_KEY).distinct(), _PAGE_KEY)
            .join(new_df, _STEP_KEY, "left_anti")
        )

        def write_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for key, page_batches in consecutive_groups(batches, _PAGE_KEY):
                (page,) = key.to_pylist()
                chunks = (b"".join(batch["line"].to_pylist()) for batch in page_batches)
                raw_files.write_file_atomically(
                    f"{folder}/run={page['run_id']}",
                    f"part-{page['page']:012d}.txt",
                    chunks,
                )
                yield key

        pages_df = (
            new_df.unionByName(unchanged_df)
            .repartition(*_PAGE_KEY)
            .sortWithinPartitions(*_STEP_KEY)
        )
        force_evaluation(pages_df.mapInArrow(write_pages, "run_id bigint, page bigint"))
