"""Sample sheet checks and expansion: unit ids, run configs, input checks, manifest and worklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoframe.functions.ids import EDGE_SPACE, clean_id, unit_uid
from genoframe.operators.common import SHEET_REQUIRED, sheet_rows, sized_broadcast

DEFAULT_PLATFORM = "DNBSEQ"
DEFAULT_OUT = "/results/inputs"
FINAL_ROOT = "/results/final"
STATUS_ROOT = "/scratch/status"

# The fourteen reference bundle files: (label, suffix appended to the genome prefix or a site-set path).
BUNDLE_GENOME = [
    ("fasta", ".fa"), ("fasta_index", ".fa.fai"), ("dict", ".dict"), ("index_0123", ".fa.0123"),
    ("amb", ".fa.amb"), ("ann", ".fa.ann"), ("bwt", ".fa.bwt.2bit.64"), ("pac", ".fa.pac"),
]
BUNDLE_SITES = [
    ("dbsnp", "dbsnp", ".vcf"), ("dbsnp_index", "dbsnp", ".vcf.idx"),
    ("mills", "mills", ".vcf.gz"), ("mills_index", "mills", ".vcf.gz.tbi"),
    ("known_indels", "known_indels", ".vcf.gz"), ("known_indels_index", "known_indels", ".vcf.gz.tbi"),
]
DEFAULT_BUNDLE = {
    "prefix": "/refs/gx_ref_v1/genome",
    "dbsnp": "/refs/gx_ref_v1/snp_sites",
    "mills": "/refs/gx_ref_v1/indels_gold",
    "known_indels": "/refs/gx_ref_v1/indels_known",
}


def check_columns(sheet: DataFrame, required=SHEET_REQUIRED) -> None:
    """Fail when a required sheet column is missing (extra columns are allowed)."""
    missing = [c for c in required if c not in sheet.columns]
    if missing:
        raise ValueError(f"sample sheet lacks required columns: {', '.join(missing)}")


def sheet_table(sheet: DataFrame) -> DataFrame:
    """Distinct sheet rows, every cell text, missing cells ''; required columns first."""
    check_columns(sheet)
    rows = sheet_rows(sheet)
    extra = [c for c in rows.columns if c not in SHEET_REQUIRED]
    return rows.select(*SHEET_REQUIRED, *extra)


def unit_ids(sheet: DataFrame) -> DataFrame:
    rows = sheet_table(sheet).select("sample_name", "read_group_id").distinct()
    return rows.select(
        "sample_name", "read_group_id", clean_id("sample_name").alias("clean_sample"),
        clean_id("read_group_id").alias("clean_rg"), unit_uid("sample_name", "read_group_id").alias("sample_uid"))


def with_uid(rows: DataFrame) -> DataFrame:
    return rows.withColumn("sample_uid", unit_uid("sample_name", "read_group_id"))


def run_config(sheet: DataFrame, default_platform: str = DEFAULT_PLATFORM) -> DataFrame:
    rows = with_uid(sheet_table(sheet))
    return rows.select(
        "sample_uid", clean_id("sample_name").alias("sample_name"), "read_group_id", "library_name",
        "platform_unit", "platform_name",
        F.when(F.col("platform_name") != "", F.col("platform_name")).otherwise(F.lit(default_platform))
        .alias("platform_effective"), "sequencing_center")


def _read_files(rows: DataFrame) -> DataFrame:
    """(row columns..., which, path) for fq1 and fq2 of each row."""
    return rows.select("*", F.explode(F.array(
        F.struct(F.lit("fq1").alias("which"), F.col("fq1").alias("path")),
        F.struct(F.lit("fq2").alias("which"), F.col("fq2").alias("path")))).alias("_f")).select(
        "*", "_f.which", "_f.path").drop("_f")


def missing_inputs(sheet: DataFrame, inventory: DataFrame) -> DataFrame:
    rows = with_uid(sheet_table(sheet))
    files = _read_files(rows).select("sample_uid", "which", "path").distinct()
    inv = inventory.select("path").distinct().withColumn("_present", F.lit(True))
    j = files.join(inv, "path", "left")
    reason = F.when(F.col("path") == "", "missing path").when(F.col("_present").isNull(), "missing file")
    return j.select("sample_uid", "which", "path", reason.alias("reason")).filter(F.col("reason").isNotNull())


def bundle_paths(spark, bundle: dict | None = None) -> DataFrame:
    b = dict(DEFAULT_BUNDLE, **(bundle or {}))
    rows = [(label, b["prefix"] + suffix) for label, suffix in BUNDLE_GENOME]
    rows += [(label, b[key] + suffix) for label, key, suffix in BUNDLE_SITES]
    return spark.createDataFrame(rows, "label string, path string")


def bundle_gaps(inventory: DataFrame, bundle: dict | None = None) -> DataFrame:
    """Required bundle files with no exact path in the listing (the fourteen-row table is broadcast)."""
    need = F.broadcast(bundle_paths(inventory.sparkSession, bundle))
    return need.join(inventory.select("path"), "path", "left_anti").select("label", "path")


def uid_collisions(sheet: DataFrame) -> DataFrame:
    rows = with_uid(sheet_table(sheet))
    g = rows.groupBy("sample_uid").agg(F.count("*").alias("n_rows"),
                                      F.array_sort(F.collect_set("sample_name")).alias("sample_names"))
    return g.filter(F.col("n_rows") >= 2)


def screened_rows(sheet: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct sheet rows with their unit id and a rejection reason (null when accepted)."""
    rows = with_uid(sheet_table(sheet))
    inv = inventory.select("path").distinct()
    present = inv.withColumn("_ok", F.lit(True))
    r = rows.join(present.withColumnRenamed("path", "fq1").withColumnRenamed("_ok", "_ok1"), "fq1", "left") \
        .join(present.withColumnRenamed("path", "fq2").withColumnRenamed("_ok", "_ok2"), "fq2", "left")
    coll = uid_collisions(sheet).select("sample_uid", F.lit(True).alias("_coll"))
    r = r.join(coll, "sample_uid", "left")
    reason = (F.when((F.col("fq1") == "") | (F.col("fq2") == ""), "missing path")
              .when(F.col("_ok1").isNull() | F.col("_ok2").isNull(), "missing file")
              .when(F.col("_coll").isNotNull(), "uid collision"))
    return r.withColumn("reject_reason", reason).drop("_ok1", "_ok2", "_coll")


def manifest(sheet: DataFrame, inventory: DataFrame, out: str = DEFAULT_OUT) -> DataFrame:
    """Accepted units: sample_uid, sample_name (clean), read_group_id (raw), fq1, fq2, inputs_json."""
    r = screened_rows(sheet, inventory).filter(F.col("reject_reason").isNull())
    return r.select("sample_uid", clean_id("sample_name").alias("sample_name"), "read_group_id", "fq1", "fq2",
                    F.concat(F.lit(out.rstrip("/") + "/"), F.col("sample_uid"), F.lit(".inputs.json"))
                    .alias("inputs_json"))


def manifest_rows(sheet: DataFrame, inventory: DataFrame, out: str = DEFAULT_OUT) -> DataFrame:
    m = manifest(sheet, inventory, out)
    n_units = m.select(F.count("*")).scalar()
    return m.select("sample_name", "read_group_id", "sample_uid", "fq1", "fq2", "inputs_json",
                    n_units.cast("bigint").alias("n_units"))


def ordinal(df: DataFrame, order_col: str, name: str = "task") -> DataFrame:
    """1-based rank by `order_col` (unique values) without a single-partition window.

    Rows are range-sorted; each partition's row count is gathered into a table of
    one row per partition, whose running sum gives the partition's offset.
    """
    s = df.repartitionByRange(order_col).sortWithinPartitions(order_col) \
        .withColumn("_part", F.spark_partition_id())
    w = Window.partitionBy("_part").orderBy(order_col)
    s = s.withColumn("_i", F.row_number().over(w))
    sizes = s.groupBy("_part").agg(F.max("_i").alias("_n"))
    ws = Window.orderBy("_part")  # one row per partition
    offs = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(ws.rowsBetween(Window.unboundedPreceding, -1)),
                                               F.lit(0)))
    return s.join(F.broadcast(offs.select("_part", "_off")), "_part").withColumn(
        name, (F.col("_off") + F.col("_i")).cast("int")).drop("_part", "_i", "_off")


def worklist(sheet: DataFrame, inventory: DataFrame, out: str = DEFAULT_OUT) -> DataFrame:
    m = manifest(sheet, inventory, out).select("sample_uid", "inputs_json")
    # code-point order of the unit id: compare its UTF-8 bytes
    m = m.withColumn("_key", F.encode("sample_uid", "UTF-8").cast("binary"))
    return ordinal(m, "_key").select("task", "sample_uid", "inputs_json")


def final_paths(uid: F.Column, root: str = FINAL_ROOT) -> tuple[F.Column, F.Column]:
    gvcf = F.concat(F.lit(root.rstrip("/") + "/"), uid, F.lit("/"), uid, F.lit(".g.vcf.gz"))
    return gvcf, F.concat(gvcf, F.lit(".tbi"))


def pending_units(sheet: DataFrame, inventory: DataFrame, root: str = FINAL_ROOT) -> DataFrame:
    m = manifest(sheet, inventory).select("sample_uid")
    gvcf, tbi = final_paths(F.col("sample_uid"), root)
    m = m.withColumn("_gvcf", gvcf).withColumn("_tbi", tbi)
    ok = inventory.filter(F.col("size_bytes") > 0).select("path").distinct()
    j = m.join(ok.select(F.col("path").alias("_gvcf"), F.lit(True).alias("gvcf_ok")), "_gvcf", "left") \
        .join(ok.select(F.col("path").alias("_tbi"), F.lit(True).alias("tbi_ok")), "_tbi", "left")
    j = j.select("sample_uid", F.coalesce("gvcf_ok", F.lit(False)).alias("gvcf_ok"),
                 F.coalesce("tbi_ok", F.lit(False)).alias("tbi_ok"))
    return j.withColumn("pending", ~(F.col("gvcf_ok") & F.col("tbi_ok")))


def submission_decisions(sheet: DataFrame, inventory: DataFrame, root: str = FINAL_ROOT) -> DataFrame:
    """One decision per manifest unit: SKIPPED when both final outputs exist and are non-empty, else RUN."""
    p = pending_units(sheet, inventory, root)
    return p.select("sample_uid", F.when(F.col("pending"), "RUN").otherwise("SKIPPED").alias("action"))


# --- reference SQL (DuckDB) of the sheet reports, used by the tests as a second opinion --------------

_EDGE = EDGE_SPACE


def _sql_clean(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, '{_EDGE}', '', 'g'), '[^A-Za-z0-9_.\\-]+', '_', 'g')"


def _sql_blank(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL', '#N/A', 'nan') "
            f"THEN '' ELSE {c} END AS {c}")


_SHEET_COLS = ("sample_name", "fq1", "fq2", "read_group_id", "library_name", "platform_unit", "platform_name",
               "sequencing_center", "batch", "notes")
_UID = _sql_clean(f"{_sql_clean('sample_name')} || '__' || {_sql_clean('read_group_id')}")
_SHEET_CTE = (
    "sheet AS (SELECT DISTINCT " + ", ".join(_sql_blank(c) for c in _SHEET_COLS) + " FROM sample_sheet), "
    f"units AS (SELECT *, {_UID} AS sample_uid FROM sheet), "
    "uid_rows AS (SELECT sample_uid, count(*) AS n FROM units GROUP BY sample_uid), "
    "accepted AS (SELECT u.* FROM units u JOIN uid_rows r USING (sample_uid) "
    " WHERE r.n = 1 AND u.fq1 <> '' AND u.fq2 <> '' "
    " AND u.fq1 IN (SELECT path FROM file_inventory) AND u.fq2 IN (SELECT path FROM file_inventory)), "
    f"manifest AS (SELECT sample_uid, {_sql_clean('sample_name')} AS sample_name, read_group_id, fq1, fq2, "
    " '/results/inputs/' || sample_uid || '.inputs.json' AS inputs_json FROM accepted), "
    "done AS (SELECT m.sample_uid, "
    " EXISTS (SELECT 1 FROM file_inventory f WHERE f.size_bytes > 0 AND f.path = "
    "   '/results/final/' || m.sample_uid || '/' || m.sample_uid || '.g.vcf.gz') AS gvcf_ok, "
    " EXISTS (SELECT 1 FROM file_inventory f WHERE f.size_bytes > 0 AND f.path = "
    "   '/results/final/' || m.sample_uid || '/' || m.sample_uid || '.g.vcf.gz.tbi') AS tbi_ok "
    " FROM manifest m)"
)

SHEET_ROWS_SQL = f"WITH {_SHEET_CTE} SELECT {', '.join(_SHEET_COLS)} FROM sheet"

UNIT_IDS_SQL = (
    f"WITH {_SHEET_CTE} SELECT DISTINCT sample_name, read_group_id, {_sql_clean('sample_name')} AS clean_sample, "
    f"{_sql_clean('read_group_id')} AS clean_rg, sample_uid FROM units"
)

RUN_CONFIG_SQL = (
    f"WITH {_SHEET_CTE} SELECT sample_uid, {_sql_clean('sample_name')} AS sample_name, read_group_id, "
    "library_name, platform_unit, platform_name, "
    "CASE WHEN platform_name = '' THEN 'DNBSEQ' ELSE platform_name END AS platform_effective, "
    "sequencing_center FROM units"
)

MISSING_INPUTS_SQL = (
    f"WITH {_SHEET_CTE}, files AS ("
    " SELECT sample_uid, 'fq1' AS which, fq1 AS path FROM units UNION "
    " SELECT sample_uid, 'fq2' AS which, fq2 AS path FROM units) "
    "SELECT DISTINCT sample_uid, which, path, "
    " CASE WHEN path = '' THEN 'missing path' ELSE 'missing file' END AS reason "
    "FROM files WHERE path = '' OR path NOT IN (SELECT path FROM file_inventory)"
)

BUNDLE_GAPS_SQL = (
    "WITH req(label, path) AS (VALUES "
    "('fasta', '/refs/gx_ref_v1/genome.fa'), ('fasta_index', '/refs/gx_ref_v1/genome.fa.fai'), "
    "('dict', '/refs/gx_ref_v1/genome.dict'), ('index_0123', '/refs/gx_ref_v1/genome.fa.0123'), "
    "('amb', '/refs/gx_ref_v1/genome.fa.amb'), ('ann', '/refs/gx_ref_v1/genome.fa.ann'), "
    "('bwt', '/refs/gx_ref_v1/genome.fa.bwt.2bit.64'), ('pac', '/refs/gx_ref_v1/genome.fa.pac'), "
    "('dbsnp', '/refs/gx_ref_v1/snp_sites.vcf'), ('dbsnp_index', '/refs/gx_ref_v1/snp_sites.vcf.idx'), "
    "('mills', '/refs/gx_ref_v1/indels_gold.vcf.gz'), ('mills_index', '/refs/gx_ref_v1/indels_gold.vcf.gz.tbi'), "
    "('known_indels', '/refs/gx_ref_v1/indels_known.vcf.gz'), "
    "('known_indels_index', '/refs/gx_ref_v1/indels_known.vcf.gz.tbi')) "
    "SELECT label, path FROM req WHERE path NOT IN (SELECT path FROM file_inventory)"
)

UID_COLLISIONS_SQL = (
    f"WITH {_SHEET_CTE} SELECT sample_uid, count(*) AS n_rows, list_sort(list(DISTINCT sample_name)) AS sample_names "
    "FROM units GROUP BY sample_uid HAVING count(*) >= 2"
)

RUN_INPUTS_BUILD_SQL = f"WITH {_SHEET_CTE} SELECT sample_uid, sample_name, read_group_id, fq1, fq2, inputs_json FROM manifest"

MANIFEST_ROWS_SQL = (
    f"WITH {_SHEET_CTE} SELECT sample_name, read_group_id, sample_uid, fq1, fq2, inputs_json, "
    "count(*) OVER () AS n_units FROM manifest"
)

WORKLIST_SQL = (
    f"WITH {_SHEET_CTE} SELECT CAST(row_number() OVER (ORDER BY sample_uid) AS INTEGER) AS task, sample_uid, "
    "inputs_json FROM manifest"
)

PENDING_UNITS_SQL = f"WITH {_SHEET_CTE} SELECT sample_uid, gvcf_ok, tbi_ok, NOT (gvcf_ok AND tbi_ok) AS pending FROM done"

COHORT_SUBMISSION_SQL = (
    f"WITH {_SHEET_CTE} SELECT sample_uid, CASE WHEN gvcf_ok AND tbi_ok THEN 'SKIPPED' ELSE 'RUN' END AS action "
    "FROM done"
)
