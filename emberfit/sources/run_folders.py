"""Output folders with run metadata, so a job can resume its own run and reject output from any other."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from emberfit.sources import files
from emberfit.sources.saves import Saves
from emberfit.workspace import new_scratch_path


class DifferentRun(ValueError):
    """Raised when an output folder belongs to a run with a different job, settings or input."""


@dataclass(frozen=True)
class RunFolder:
    """A run's folder, and the ``record`` of its job, settings and input."""

    spark: SparkSession
    path: str
    record: dict

    def saves(self, name: str, label: str = "step") -> Saves:
        """Open the commit store in the subfolder ``name``."""
        return Saves(self.spark, f"{self.path}/{name}", label)

    def write_record(self, path: str) -> None:
        """Write the run metadata as a JSON file."""
        files.write_text(self.spark, path, json.dumps(self.record, indent=1))


def _fingerprint(rows: DataFrame) -> str:
    """Return an order-independent fingerprint made of the row count and a checksum."""
    count, checksum = rows.agg(
        F.count("*"), F.sum(xxhash64(*rows.columns).cast("decimal(38)"))
    ).first()
    return f"{count} rows, checksum {checksum}"


def open_run(
    spark: SparkSession,
    output_dir: str | None,
    job: str,
    inputs: Sequence[DataFrame],
    settings: dict,
    step: int = 0,
) -> RunFolder:
    """Start or resume a run in ``output_dir``, raising ``DifferentRun`` if it belongs to another run.

    ``settings`` must match across restarts. Jobs that append commits to a folder register each ``step`` separately.
    Without ``output_dir``, a new scratch folder is used. It is never reopened, so inputs are not fingerprinted.
    """
    metadata = {
        "job": job,
        "input": [_fingerprint(df) for df in inputs] if output_dir else None,
        **settings,
    }
    run = RunFolder(
        spark,
        output_dir or new_scratch_path(spark, job),
        json.loads(json.dumps(metadata)),
    )
    metadata_store = run.saves("run")
    metadata_store.commit(step, settings=run.write_record)
    stored = json.loads(files.read_text(spark, metadata_store.path(step, "settings")))
    if changed_keys := [
        key for key in stored | run.record if stored.get(key) != run.record.get(key)
    ]:
        changes = "; ".join(
            f"{key} was {stored.get(key)} and is now {run.record.get(key)}"
            for key in changed_keys
        )
        raise DifferentRun(f"{run.path} belongs to another run: {changes}")
    return run
