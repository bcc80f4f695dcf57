"""Parquet table access by name inside one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "sample_sheet", "fastq_lines", "alignments", "contigs", "ref_bins", "known_sites",
    "run_status", "time_logs", "program_records", "file_inventory",
)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


class Tables:
    """Lazy accessor: `Tables(spark, folder).alignments` reads that table once per access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load(self.spark, self.folder, name)
