"""Shared DataFrame steps: exact de-duplication, size-checked broadcast, sheet lookups, runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoframe.functions.ids import blank_missing, strip_unicode, unit_uid

SHEET_REQUIRED = (
    "sample_name", "fq1", "fq2", "read_group_id", "library_name", "platform_unit",
    "platform_name", "sequencing_center",
)

# Row bound under which a side is broadcast after it was counted.
BROADCAST_MAX_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast `df` only when a count proves it small; otherwise leave the join to the planner."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def distinct_rows(df: DataFrame, cluster_by: tuple[str, ...] = ("rg_id", "qname")) -> DataFrame:
    """Exact de-duplication of whole rows (map columns compared by their sorted entries).

    The shuffle is hashed on `cluster_by` only; that partitioning satisfies the
    all-column grouping, so later windows and groupings on (rg_id, qname) reuse it.
    """
    cols = df.columns
    maps = [f.name for f in df.schema.fields if f.dataType.typeName() == "map"]
    out = df
    for m in maps:
        out = out.withColumn(m, F.array_sort(F.map_entries(m)))
    keys = [c for c in cluster_by if c in cols]
    if keys:
        out = out.repartition(*keys)
    out = out.dropDuplicates()
    for m in maps:
        out = out.withColumn(m, F.map_from_entries(m))
    return out.select(*cols)


def row_digest(df: DataFrame) -> Column:
    """128 bits that are equal for equal rows (map columns compared by their sorted entries)."""
    values = [F.array_sort(F.map_entries(f.name)).alias(f.name) if f.dataType.typeName() == "map" else F.col(f.name) for f in df.schema.fields]
    return F.unhex(F.md5(F.to_json(F.struct(*values))))


def sheet_rows(sheet: DataFrame) -> DataFrame:
    """Every column as text, NA-like cells as '', one row per distinct sheet row."""
    cols = [F.col(c).cast("string").alias(c) for c in sheet.columns]
    out = sheet.select(*cols)
    out = out.select(*[blank_missing(c).alias(c) for c in out.columns])
    return out.dropDuplicates()


def library_of_read_group(sheet: DataFrame) -> DataFrame:
    """(rg_key, library): the sheet's library per read-group id trimmed of blanks."""
    rows = sheet_rows(sheet)
    return (
        rows.select(strip_unicode("read_group_id").alias("rg_key"), F.col("library_name").alias("library"))
        .groupBy("rg_key").agg(F.min("library").alias("library"))
    )


def units_of_sheet(sheet: DataFrame) -> DataFrame:
    """Distinct sheet rows with their unit id."""
    rows = sheet_rows(sheet)
    return rows.withColumn("sample_uid", unit_uid("sample_name", "read_group_id"))


def with_library(aln: DataFrame, sheet: DataFrame) -> DataFrame:
    """Attach `library` to alignment rows by their trimmed read-group id (sheet side is size-checked)."""
    libs = sized_broadcast(library_of_read_group(sheet))
    return (
        aln.withColumn("rg_key", strip_unicode("rg_id"))
        .join(libs, "rg_key", "left")
        .drop("rg_key")
    )


# Positions are worked on in chunks of this length, so that no window spans a whole contig. A multiple of the bin length.
CHUNK = 1_000_000


def chunk_of(pos: str) -> Column:
    """The chunk that holds a 1-based position."""
    return F.floor((F.col(pos) - 1) / CHUNK)


_FOLD = {"min": F.min, "max": F.max, "sum": F.sum}


def join_across_chunks(pieces: DataFrame, keys: list[str], label: str, aggs: dict[str, str]) -> DataFrame:
    """Join stretches (keys, start, end, label) that go on behind a chunk border; all others are whole already.

    At most two stretches of a chunk touch its borders, so the window over a contig holds few rows. `aggs` maps a column to
    'min', 'max' or 'sum'.
    """
    columns = [*keys, label, "start", "end", *aggs]
    touches = ((F.col("start") - 1) % CHUNK == 0) | (F.col("end") % CHUNK == 0)
    return pieces.where(~touches).select(*columns).unionByName(_join_neighbours(pieces.where(touches), keys, label, aggs).select(*columns))


def _join_neighbours(pieces: DataFrame, keys: list[str], label: str, aggs: dict[str, str]) -> DataFrame:
    """Join stretches (keys, start, end, label) of one label that follow each other without a gap, sorting all of a key."""
    w = Window.partitionBy(*keys).orderBy("start")
    goes_on = (F.lag("end").over(w) + 1 == F.col("start")) & F.lag(label).over(w).eqNullSafe(F.col(label))
    numbered = pieces.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(w))
    return numbered.groupBy(*keys, "_run", label).agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *[_FOLD[how](c).alias(c) for c, how in aggs.items()])


def join_pieces(pieces: DataFrame, keys: list[str], label: str, aggs: dict[str, str]) -> DataFrame:
    """Maximal stretches from pieces of them (keys, start, end, label), none of which crosses a chunk border."""
    in_chunks = _join_neighbours(pieces.withColumn("_chunk", chunk_of("start")), [*keys, "_chunk"], label, aggs)
    return join_across_chunks(in_chunks, keys, label, aggs)


def runs_in_chunks(df: DataFrame, keys: list[str], pos: str, label: str, aggs: dict[str, tuple[str, str]]) -> DataFrame:
    """Runs of consecutive positions with an equal label inside each chunk: keys, label, start, end and `aggs`, which maps a
    name to ('min'|'max'|'sum', column)."""
    w = Window.partitionBy(*keys, "_chunk", label).orderBy(pos)
    placed = df.withColumn("_chunk", chunk_of(pos)).withColumn("_run", F.col(pos) - F.row_number().over(w))
    return placed.groupBy(*keys, "_chunk", label, "_run").agg(
        F.min(pos).alias("start"), F.max(pos).alias("end"), *[_FOLD[how](c).alias(name) for name, (how, c) in aggs.items()]).drop("_run", "_chunk")


def consecutive_runs(df: DataFrame, keys: list[str], pos: str, label: str, aggs: dict[str, tuple[str, str]]) -> DataFrame:
    """Maximal runs of consecutive positions with an equal label, per key; see `runs_in_chunks`."""
    return join_across_chunks(runs_in_chunks(df, keys, pos, label, aggs), keys, label, {name: how for name, (how, _) in aggs.items()})


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as a compressed table under the shared checkpoint folder and read back.

    For tables of many rows: the copy takes far less room than that of `stage`, but does not keep rows in order.
    """
    from genoframe.session import scratch_path

    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and continue from the written copy.

    Used where one intermediate feeds several branches of a report (pileups,
    duplicate inputs, covariate counts): the branches read the written table
    instead of each recomputing the scans and shuffles behind it, and a lost
    executor costs a re-read, not a recomputation of the whole lineage.
    """
    from genoframe.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
