"""Running a cohort: every pending unit once, with a running flag while it works and a status row for each attempt.

The status log is what a restart goes on from. Units run in batches; a batch's attempts are logged before the next one
starts, so after a stop only the units of one batch are open, and those whose outputs exist by then are not run again.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

STATUS = ("sample_uid string, status string, slurm_job_id string, slurm_array_task_id string, start_time string, end_time string, "
          "run_dir string, final_dir string, input_json string")


@dataclass(frozen=True)
class Cohort:
    """Where a cohort's files are: status log (a table), running flags, work folders, results and run configurations."""

    log: str
    status: str
    runs: str
    final: str
    inputs: str

    def outputs(self, unit: str) -> tuple[str, str]:
        gvcf = f"{self.final}/{unit}/{unit}.g.vcf.gz"
        return gvcf, gvcf + ".tbi"

    def flag(self, unit: str) -> str:
        return f"{self.status}/{unit}.running"


class Storage:
    """Single files on whatever storage Spark reads, shared or local."""

    def __init__(self, spark: SparkSession):
        self.jvm, self.conf = spark._jvm, spark._jsc.hadoopConfiguration()

    def _at(self, path: str):
        where = self.jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self.conf), where

    def is_filled(self, path: str) -> bool:
        storage, where = self._at(path)
        return storage.exists(where) and storage.getFileStatus(where).getLen() > 0

    def put_flag(self, path: str) -> bool:
        """Make an empty file; false if there is one already."""
        storage, where = self._at(path)
        return storage.createNewFile(where)

    def remove(self, path: str) -> None:
        storage, where = self._at(path)
        storage.delete(where, False)


def _batches(units: Iterable[str], size: int) -> Iterator[list[str]]:
    units = iter(units)
    while batch := list(islice(units, size)):
        yield batch


def submit_cohort(decisions: DataFrame, cohort: Cohort, run: Callable[[list[str]], None], job_id: str = "NA", batch_size: int = 64,
                  clock: Callable[[], datetime.datetime] = datetime.datetime.now) -> None:
    """Run the units that `decisions` (sample_uid, action) marks RUN, in order of their ids.

    `run` gets a batch of unit ids and writes their two outputs. A unit is SUCCESS when both exist and are not empty,
    whatever `run` said about the others, else FAILED. An error that `run` raises is passed on once the batch is logged.
    Units marked SKIPPED, and those finished since, get a SKIPPED row and are not run. A unit that already has a running
    flag belongs to another submission, or to one that was killed, and is left alone. Flags are removed on every exit.
    """
    spark = decisions.sparkSession
    storage = Storage(spark)

    def log(rows: list[tuple[str, str, str]], end: str) -> None:
        if rows:
            table = spark.createDataFrame([(unit, status, job_id, str(task), start, end, f"{cohort.runs}/{unit}", f"{cohort.final}/{unit}",
                                            f"{cohort.inputs}/{unit}.inputs.json") for task, (unit, status, start) in enumerate(rows, 1)], STATUS)
            table.coalesce(1).write.mode("append").parquet(cohort.log)

    def now() -> str:
        return clock().strftime("%Y-%m-%d %H:%M:%S")

    def finished(unit: str) -> bool:
        return all(storage.is_filled(path) for path in cohort.outputs(unit))

    skipped = (r.sample_uid for r in decisions.where("action = 'SKIPPED'").orderBy("sample_uid").toLocalIterator())
    for batch in _batches(skipped, 10_000):
        log([(unit, "SKIPPED", now()) for unit in batch], now())
    pending = (r.sample_uid for r in decisions.where("action = 'RUN'").orderBy("sample_uid").toLocalIterator())
    for batch in _batches(pending, batch_size):
        start, flagged = now(), []
        log([(unit, "SKIPPED", start) for unit in batch if finished(unit)], start)
        try:
            for unit in batch:
                if not finished(unit) and storage.put_flag(cohort.flag(unit)):
                    flagged.append(unit)
            if flagged:
                run(flagged)
        finally:
            try:
                log([(unit, "SUCCESS" if finished(unit) else "FAILED", start) for unit in flagged], now())
            finally:
                for unit in flagged:
                    storage.remove(cohort.flag(unit))
