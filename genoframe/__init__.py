"""genoframe: germline short-read sequencing analytics as Spark DataFrame jobs.

Sample sheets, FASTQ text, alignments, a binned reference genome, known variant
sites and run logs are tables; every operator takes DataFrames and returns a
DataFrame, so Catalyst plans the work and the cluster scales it.
"""

__all__ = ["session"]
