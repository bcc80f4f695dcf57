"""Sheets and read files as real text, and submissions that stop halfway."""

from __future__ import annotations

import gzip
import os

import pytest
from genoframe.operators.meta import sheet_table
from genoframe.plans import jobs
from genoframe.plans.submission import Cohort, submit_cohort


def test_restart_runs_no_finished_unit_again(spark, tmp_path):
    cohort = Cohort(**{name: str(tmp_path / name) for name in ("log", "status", "runs", "final", "inputs")})
    units = [f"u{i}" for i in range(7)]
    decisions = spark.createDataFrame([(u, "SKIPPED" if u == "u0" else "RUN") for u in units], "sample_uid string, action string")
    ran = []

    def finish(unit, size=1):
        os.makedirs(tmp_path / "final" / unit, exist_ok=True)
        for path in cohort.outputs(unit):
            with open(path, "w") as file:
                file.write("x" * size)

    def stops(batch):
        assert all(os.path.exists(cohort.flag(u)) for u in batch)
        for unit in batch:
            if unit == "u4":
                raise RuntimeError("the machine went away")
            ran.append(unit)
            finish(unit, size=0 if unit == "u2" else 1)

    def works(batch):
        ran.extend(batch)
        for unit in batch:
            finish(unit)

    def log():
        return sorted((r.sample_uid, r.status) for r in spark.read.parquet(cohort.log).collect())

    with pytest.raises(RuntimeError, match="went away"):
        submit_cohort(decisions, cohort, stops, batch_size=2)
    assert log() == [("u0", "SKIPPED"), ("u1", "SUCCESS"), ("u2", "FAILED"), ("u3", "SUCCESS"), ("u4", "FAILED")]
    assert not [f for f in os.listdir(tmp_path / "status") if f.endswith(".running")]
    open(cohort.flag("u6"), "w").close()  # left by a killed submission
    submit_cohort(decisions, cohort, works, batch_size=3)
    assert ran == ["u1", "u2", "u3", "u2", "u4", "u5"]
    assert log()[-3:] == [("u4", "FAILED"), ("u4", "SUCCESS"), ("u5", "SUCCESS")]
    assert [f for f in os.listdir(tmp_path / "status") if f.endswith(".running")] == ["u6.running"]


def test_status_log_in_a_folder_of_files_is_streamed(spark, tmp_path):
    rows = [(f"u{i}", "", "", "2024-01-01 00:00:00", "2024-01-01 01:00:00", "done", str(i), "1") for i in range(6)]
    names = ["sample_uid", "run_dir", "final_dir", "start_time", "end_time", "status", "slurm_job_id", "slurm_array_task_id"]
    spark.createDataFrame(rows, names).selectExpr("*", "'' AS input_json").repartition(3).write.parquet(str(tmp_path / "run_status.parquet"))
    assert {r.sample_uid for r in jobs.status_stream_latest(spark, str(tmp_path)).collect()} == {f"u{i}" for i in range(6)}
