"""Run tracking: status log, durations, stuck units, resource logs, step report, provenance."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.operators.common import stage
from genoframe.operators.meta import FINAL_ROOT, STATUS_ROOT

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
STATUS_COLS = ["sample_uid", "status", "slurm_job_id", "slurm_array_task_id", "start_time", "end_time", "run_dir",
               "final_dir", "input_json"]
# Workflow steps in run order.
STEP_ORDER = ["FastqToSam", "SamToFastqAndBwaMem2", "MergeBamAlignment", "MarkDuplicatesSpark",
              "SetNmMdAndUqTags", "BaseRecalibrator", "ApplyBQSR", "HaplotypeCallerGVCF"]
STATUS_RANK = {"SUCCESS": 3, "FAILED": 2, "SKIPPED": 1}


def clean_status(log: DataFrame) -> DataFrame:
    """Header lines out, verbatim repeats once, times parsed as zone-free timestamps."""
    x = log.filter(F.col("sample_uid") != "sample_uid").dropDuplicates()
    return x.withColumn("start_ts", F.to_timestamp_ntz("start_time", F.lit(TIME_FORMAT))) \
        .withColumn("end_ts", F.to_timestamp_ntz("end_time", F.lit(TIME_FORMAT)))


def _status_order() -> F.Column:
    rank = F.lit(0)
    for k, v in STATUS_RANK.items():
        rank = F.when(F.col("status") == k, v).otherwise(rank)
    job = F.when(F.col("slurm_job_id").rlike(r"^[0-9]+$"), F.col("slurm_job_id").cast("decimal(38,0)"))
    return F.struct(F.col("end_ts"), F.col("start_ts"), F.coalesce(job, F.lit(-1).cast("decimal(38,0)")), rank)


def latest_from_clean(x: DataFrame) -> DataFrame:
    g = x.groupBy("sample_uid").agg(
        F.max_by(F.struct("status", "end_ts", "slurm_job_id"), _status_order()).alias("last"),
        F.count("*").alias("n_attempts"))
    return g.select("sample_uid", "last.status", F.col("last.end_ts").alias("end_time"), "last.slurm_job_id",
                    "n_attempts")


def latest_status(log: DataFrame) -> DataFrame:
    return latest_from_clean(clean_status(log))


def run_durations(log: DataFrame) -> DataFrame:
    x = clean_status(log).withColumn(
        "seconds", F.unix_timestamp(F.col("end_ts").cast("timestamp")) - F.unix_timestamp(F.col("start_ts").cast("timestamp")))
    return x.groupBy("status").agg(
        F.count("*").alias("n"), F.avg("seconds").alias("mean_s"),
        F.percentile("seconds", 0.5).alias("median_s"), F.percentile("seconds", 0.9).alias("p90_s"),
        F.max("seconds").cast("bigint").alias("max_s"))


def stuck_units(inventory: DataFrame, log: DataFrame, now=None, min_age_hours: float = 48.0,
                status_root: str = STATUS_ROOT) -> DataFrame:
    """Running flags with no status row ending at or after the flag, older than min_age_hours.

    `now` is a timestamp, a Column, or None for the listing's own time: the
    latest modification it records, so a stored listing always gives the same answer.
    """
    prefix = status_root.rstrip("/") + "/"
    flags = inventory.filter(F.col("path").startswith(prefix) & F.col("path").endswith(".running")).select(
        F.expr(f"substring(path, {len(prefix) + 1}, length(path) - {len(prefix)} - 8)").alias("sample_uid"),
        F.col("modified_at").cast("timestamp_ntz").alias("flag_time"))
    ends = clean_status(log).select("sample_uid", "end_ts")
    later = flags.join(ends, "sample_uid").filter(F.col("end_ts") >= F.col("flag_time")) \
        .select("sample_uid", "flag_time").distinct()
    s = flags.join(later, ["sample_uid", "flag_time"], "left_anti")
    if now is None:
        s = s.crossJoin(inventory.agg(F.max(F.col("modified_at").cast("timestamp_ntz")).alias("_now")))
        now_col = F.col("_now")
    else:
        now_col = now if isinstance(now, F.Column) else F.lit(now).cast("timestamp_ntz")
    age = (F.unix_timestamp(now_col.cast("timestamp")) - F.unix_timestamp(F.col("flag_time").cast("timestamp"))) / 3600.0
    return s.withColumn("age_hours", age.cast("double")).filter(F.col("age_hours") >= min_age_hours) \
        .select("sample_uid", "flag_time", "age_hours")


ELAPSED_RE = r"(?m)^\s*Elapsed \(wall clock\) time[^\n]*?:\s*([0-9]+(?::[0-9]+){1,2}(?:\.[0-9]+)?)\s*$"
RSS_RE = r"(?m)^\s*Maximum resident set size \(kbytes\):\s*([0-9]+)"
CPU_RE = r"(?m)^\s*Percent of CPU this job got:\s*([0-9]+)%"
EXIT_RE = r"(?m)^\s*Exit status:\s*(-?[0-9]+)"
PATH_RE = r"/attempt([0-9]+)/([^/]+)\.([^./]+)\.time\.log$"


def _found(text: str, pattern: str) -> F.Column:
    v = F.regexp_extract(text, pattern, 1)
    return F.when(v != "", v)


def parse_time_logs(logs: DataFrame) -> DataFrame:
    """(path, sample_uid, attempt, step, elapsed_s, max_rss_kb, cpu_pct, exit_status); missing lines give null."""
    el = _found("text", ELAPSED_RE)
    parts = F.split(el, ":")
    secs = F.when(F.size(parts) == 3,
                  parts[0].cast("double") * 3600 + parts[1].cast("double") * 60 + parts[2].cast("double")) \
        .when(F.size(parts) == 2, parts[0].cast("double") * 60 + parts[1].cast("double"))
    return logs.select(
        "path", F.regexp_extract("path", PATH_RE, 2).alias("sample_uid"),
        F.regexp_extract("path", PATH_RE, 1).cast("int").alias("attempt"),
        F.regexp_extract("path", PATH_RE, 3).alias("step"),
        F.when(el.isNotNull(), secs).alias("elapsed_s"),
        _found("text", RSS_RE).cast("bigint").alias("max_rss_kb"),
        _found("text", CPU_RE).cast("int").alias("cpu_pct"),
        _found("text", EXIT_RE).cast("int").alias("exit_status"))


def step_report(logs: DataFrame) -> DataFrame:
    p = parse_time_logs(logs).filter((F.col("exit_status") == 0) & F.col("elapsed_s").isNotNull())
    g = p.rollup("step").agg(F.count("*").alias("n"), F.sum("elapsed_s").alias("total_s"),
                             F.avg("elapsed_s").alias("mean_s"), F.max("max_rss_kb").alias("max_rss_kb"),
                             F.grouping_id().alias("_g"))
    grand = p.select(F.sum("elapsed_s")).scalar()
    return g.select(F.when(F.col("_g") == 0, F.col("step")).alias("step"), "n", "total_s", "mean_s",
                    "max_rss_kb", (F.col("total_s") / grand).alias("share"))


def failed_steps(logs: DataFrame) -> DataFrame:
    p = parse_time_logs(logs)
    order = F.lit(-1)
    for i, s in enumerate(STEP_ORDER):
        order = F.when(F.col("step") == s, i).otherwise(order)
    a = p.groupBy("sample_uid", "attempt").agg(
        F.max(F.coalesce(F.col("exit_status") != 0, F.lit(True))).alias("failed"),
        F.max_by("step", order).alias("stop_step"))
    return a.filter("failed").groupBy(F.col("stop_step").alias("step")).agg(F.count("*").alias("n_failed"))


def provenance_chain(records: DataFrame) -> DataFrame:
    """Root, depth and step chain of every program record, by repeated parent joins.

    Each round moves every unfinished record one link up; rounds are bounded by
    the longest chain (steps per attempt), not by the table size.
    """
    recs = records.select("record_id", "sample_uid", "step", "parent_id")
    ids = recs.select(F.col("record_id").alias("_pid"), F.col("step").alias("_pstep"),
                      F.col("parent_id").alias("_pparent"))
    # a parent link to a missing record ends the chain at the record holding it
    cur = recs.join(ids.select("_pid"), recs["parent_id"] == F.col("_pid"), "left").select(
        "record_id", "sample_uid", F.array("step").alias("chain"), F.lit(0).alias("depth"),
        F.col("record_id").alias("root_id"), F.col("_pid").alias("next_id"))
    turn = 0
    while not cur.filter(F.col("next_id").isNotNull()).isEmpty():
        turn += 1
        j = cur.join(ids, cur["next_id"] == ids["_pid"], "left")
        ok = F.col("_pid").isNotNull()
        nxt_exists = ids.select(F.col("_pid").alias("_gp"))
        j = j.join(nxt_exists, j["_pparent"] == nxt_exists["_gp"], "left")
        cur = j.select(
            "record_id", "sample_uid",
            F.when(ok, F.concat(F.array("_pstep"), "chain")).otherwise(F.col("chain")).alias("chain"),
            F.when(ok, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
            F.when(ok, F.col("_pid")).otherwise(F.col("root_id")).alias("root_id"),
            F.when(ok, F.col("_gp")).alias("next_id"))
        cur = stage(cur) if turn % 8 == 0 else cur
    return cur.select("record_id", "sample_uid", F.col("depth").cast("int"), "root_id", "chain")


def run_audit(log: DataFrame, inventory: DataFrame, records: DataFrame, final_root: str = FINAL_ROOT,
              status_root: str = STATUS_ROOT) -> DataFrame:
    """(sample_uid, last_status, outputs_ok, steps_ok, running_flag, findings) of every unit that left any trace.

    Traces are status rows, step records and final GVCFs. `findings` names what contradicts, such as a unit logged as
    SUCCESS whose output is missing or empty, or an output that no logged success explains.
    """
    status = clean_status(log).groupBy("sample_uid").agg(
        F.max_by("status", _status_order()).alias("last_status"), F.max(F.col("status") == "SUCCESS").alias("_succeeded"))
    final = rf"(?s)^{re.escape(final_root.rstrip('/'))}/(.+)/\1\.g\.vcf\.gz(\.tbi)?$"
    filled, index = F.col("size_bytes") > 0, F.regexp_extract("path", final, 2) != ""
    outputs = inventory.filter(F.col("path").rlike(final)).groupBy(F.regexp_extract("path", final, 1).alias("sample_uid")).agg(
        F.max(~index).alias("_listed"), (F.max(filled & ~index) & F.max(filled & index)).alias("_whole")).filter("_listed")
    flag = rf"(?s)^{re.escape(status_root.rstrip('/'))}/(.+)\.running$"
    flags = inventory.filter(F.col("path").rlike(flag)).select(
        F.regexp_extract("path", flag, 1).alias("sample_uid"), F.lit(True).alias("_flag")).distinct()
    every_step = F.size(F.array_intersect("chain", F.array(*map(F.lit, STEP_ORDER)))) == len(STEP_ORDER)
    steps = provenance_chain(records).groupBy("sample_uid").agg(F.max(every_step).alias("_steps"))
    x = status.join(steps, "sample_uid", "full").join(outputs, "sample_uid", "full").join(flags, "sample_uid", "left")
    x = x.select("sample_uid", "last_status", F.coalesce("_whole", F.lit(False)).alias("outputs_ok"), F.coalesce("_steps", F.lit(False)).alias("steps_ok"),
                 F.coalesce("_flag", F.lit(False)).alias("running_flag"), F.coalesce("_succeeded", F.lit(False)).alias("_succeeded"), "_steps")
    success = F.col("last_status") == "SUCCESS"
    rules = {
        "success_without_output": success & ~F.col("outputs_ok"),
        "success_without_steps": success & ~F.col("steps_ok"),
        "success_still_flagged": success & F.col("running_flag"),
        "output_without_success": F.col("outputs_ok") & ~F.col("_succeeded"),
        "steps_without_status": F.col("_steps").isNotNull() & F.col("last_status").isNull(),
    }
    findings = F.array_compact(F.array(*[F.when(holds, name) for name, holds in rules.items()]))
    return x.withColumn("findings", findings).drop("_succeeded", "_steps")


# --- reference SQL (DuckDB) of the run-tracking reports -------------------------------------------------

_CLEAN_STATUS_CTE = (
    "c AS (SELECT DISTINCT * FROM run_status WHERE sample_uid <> 'sample_uid'), "
    "t AS (SELECT *, strptime(start_time, '%Y-%m-%d %H:%M:%S') AS s_ts, "
    " strptime(end_time, '%Y-%m-%d %H:%M:%S') AS e_ts, "
    " CASE WHEN regexp_full_match(slurm_job_id, '[0-9]+') THEN CAST(slurm_job_id AS DECIMAL(38,0)) "
    "  ELSE -1 END AS jid, "
    " CASE status WHEN 'SUCCESS' THEN 3 WHEN 'FAILED' THEN 2 WHEN 'SKIPPED' THEN 1 ELSE 0 END AS srank FROM c)"
)

LATEST_STATUS_SQL = (
    f"WITH {_CLEAN_STATUS_CTE}, r AS (SELECT *, row_number() OVER (PARTITION BY sample_uid "
    " ORDER BY e_ts DESC NULLS LAST, s_ts DESC NULLS LAST, jid DESC, srank DESC) AS rn, "
    " count(*) OVER (PARTITION BY sample_uid) AS n_attempts FROM t) "
    "SELECT sample_uid, status, e_ts AS end_time, slurm_job_id, n_attempts FROM r WHERE rn = 1"
)

RUN_DURATIONS_SQL = (
    f"WITH {_CLEAN_STATUS_CTE}, d AS (SELECT status, CAST(epoch(e_ts) - epoch(s_ts) AS BIGINT) AS seconds FROM t) "
    "SELECT status, count(*) AS n, avg(seconds) AS mean_s, quantile_cont(seconds, 0.5) AS median_s, "
    "quantile_cont(seconds, 0.9) AS p90_s, max(seconds) AS max_s FROM d GROUP BY status"
)

STUCK_UNITS_SQL = (
    f"WITH {_CLEAN_STATUS_CTE}, "
    "flags AS (SELECT substr(path, 17, length(path) - 24) AS sample_uid, modified_at AS flag_time "
    " FROM file_inventory WHERE starts_with(path, '/scratch/status/') AND ends_with(path, '.running')), "
    "now AS (SELECT max(modified_at) AS now FROM file_inventory), "
    "a AS (SELECT f.sample_uid, f.flag_time, (epoch(now.now) - epoch(f.flag_time)) / 3600.0 AS age_hours "
    " FROM flags f, now WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.sample_uid = f.sample_uid "
    " AND t.e_ts >= f.flag_time)) "
    "SELECT sample_uid, flag_time, age_hours FROM a WHERE age_hours >= 48"
)

_PARSED_LOGS_CTE = (
    "p0 AS (SELECT path, "
    " regexp_extract(path, '/attempt([0-9]+)/([^/]+)\\.([^./]+)\\.time\\.log$', 2) AS sample_uid, "
    " CAST(nullif(regexp_extract(path, '/attempt([0-9]+)/([^/]+)\\.([^./]+)\\.time\\.log$', 1), '') AS INTEGER) "
    "  AS attempt, "
    " regexp_extract(path, '/attempt([0-9]+)/([^/]+)\\.([^./]+)\\.time\\.log$', 3) AS step, "
    " nullif(regexp_extract(text, '(?m)^\\s*Elapsed \\(wall clock\\) time.*?: *([0-9]+(:[0-9]+){1,2}(\\.[0-9]+)?)\\s*$', 1), '') "
    "  AS el, "
    " CAST(nullif(regexp_extract(text, '(?m)^\\s*Maximum resident set size \\(kbytes\\): *([0-9]+)', 1), '') AS BIGINT) "
    "  AS max_rss_kb, "
    " CAST(nullif(regexp_extract(text, '(?m)^\\s*Percent of CPU this job got: *([0-9]+)%', 1), '') AS INTEGER) AS cpu_pct, "
    " CAST(nullif(regexp_extract(text, '(?m)^\\s*Exit status: *(-?[0-9]+)', 1), '') AS INTEGER) AS exit_status "
    " FROM time_logs), "
    "p AS (SELECT path, sample_uid, attempt, step, "
    " CASE len(string_split(el, ':')) "
    "  WHEN 3 THEN CAST(string_split(el, ':')[1] AS DOUBLE) * 3600 + CAST(string_split(el, ':')[2] AS DOUBLE) * 60 "
    "   + CAST(string_split(el, ':')[3] AS DOUBLE) "
    "  WHEN 2 THEN CAST(string_split(el, ':')[1] AS DOUBLE) * 60 + CAST(string_split(el, ':')[2] AS DOUBLE) "
    " END AS elapsed_s, max_rss_kb, cpu_pct, exit_status FROM p0)"
)

TIME_LOG_PARSE_SQL = f"WITH {_PARSED_LOGS_CTE} SELECT * FROM p"

STEP_REPORT_SQL = (
    f"WITH {_PARSED_LOGS_CTE}, ok AS (SELECT * FROM p WHERE exit_status = 0 AND elapsed_s IS NOT NULL) "
    "SELECT CASE WHEN grouping(step) = 0 THEN step END AS step, count(*) AS n, sum(elapsed_s) AS total_s, "
    "avg(elapsed_s) AS mean_s, max(max_rss_kb) AS max_rss_kb, "
    "sum(elapsed_s) / (SELECT sum(elapsed_s) FROM ok) AS share FROM ok GROUP BY ROLLUP (step)"
)

FAILED_STEPS_SQL = (
    f"WITH {_PARSED_LOGS_CTE}, o AS (SELECT *, CASE step "
    + " ".join(f"WHEN '{s}' THEN {i}" for i, s in enumerate(STEP_ORDER))
    + " ELSE -1 END AS k FROM p), "
    "a AS (SELECT sample_uid, attempt, bool_or(exit_status IS NULL OR exit_status <> 0) AS failed, "
    " arg_max(step, k) AS stop_step FROM o GROUP BY sample_uid, attempt) "
    "SELECT stop_step AS step, count(*) AS n_failed FROM a WHERE failed GROUP BY stop_step"
)

PROVENANCE_CHAIN_SQL = (
    "WITH RECURSIVE walk(record_id, sample_uid, cur, depth, chain, nxt) AS ("
    " SELECT record_id, sample_uid, record_id, 0, [step], parent_id FROM program_records "
    " UNION ALL "
    " SELECT w.record_id, w.sample_uid, p.record_id, w.depth + 1, list_prepend(p.step, w.chain), p.parent_id "
    " FROM walk w JOIN program_records p ON p.record_id = w.nxt) "
    "SELECT record_id, sample_uid, CAST(depth AS INTEGER) AS depth, cur AS root_id, chain FROM walk "
    "WHERE nxt IS NULL OR nxt NOT IN (SELECT record_id FROM program_records)"
)


def _run_audit_sql() -> str:
    final, flags = f"{FINAL_ROOT}/", f"{STATUS_ROOT}/"
    steps = ", ".join(f"'{s}'" for s in STEP_ORDER)
    return (
        f"WITH ls AS ({LATEST_STATUS_SQL}), ch AS ({PROVENANCE_CHAIN_SQL}), "
        "won AS (SELECT DISTINCT sample_uid FROM run_status WHERE status = 'SUCCESS'), "
        f"st AS (SELECT sample_uid, bool_or(list_has_all(chain, [{steps}])) AS whole FROM ch GROUP BY sample_uid), "
        f"named AS (SELECT DISTINCT split_part(path, '/', 4) AS sample_uid FROM file_inventory WHERE path LIKE '{final}%' "
        f" AND path = '{final}' || split_part(path, '/', 4) || '/' || split_part(path, '/', 4) || '.g.vcf.gz'), "
        "u AS (SELECT sample_uid FROM ls UNION SELECT sample_uid FROM st UNION SELECT sample_uid FROM named), "
        "x AS (SELECT u.sample_uid, ls.status AS last_status, "
        f" (SELECT count(DISTINCT path) = 2 FROM file_inventory f WHERE size_bytes > 0 AND f.path IN ('{final}' || u.sample_uid || '/' || "
        f"  u.sample_uid || '.g.vcf.gz', '{final}' || u.sample_uid || '/' || u.sample_uid || '.g.vcf.gz.tbi')) AS outputs_ok, "
        " coalesce(st.whole, false) AS steps_ok, "
        f" EXISTS (SELECT 1 FROM file_inventory f WHERE f.path = '{flags}' || u.sample_uid || '.running') AS running_flag, "
        " u.sample_uid IN (SELECT sample_uid FROM won) AS won, st.sample_uid IS NOT NULL AS logged "
        " FROM u LEFT JOIN ls ON ls.sample_uid = u.sample_uid LEFT JOIN st ON st.sample_uid = u.sample_uid) "
        "SELECT sample_uid, last_status, outputs_ok, steps_ok, running_flag, list_filter(["
        "CASE WHEN last_status = 'SUCCESS' AND NOT outputs_ok THEN 'success_without_output' END, "
        "CASE WHEN last_status = 'SUCCESS' AND NOT steps_ok THEN 'success_without_steps' END, "
        "CASE WHEN last_status = 'SUCCESS' AND running_flag THEN 'success_still_flagged' END, "
        "CASE WHEN outputs_ok AND NOT won THEN 'output_without_success' END, "
        "CASE WHEN logged AND last_status IS NULL THEN 'steps_without_status' END], lambda f: f IS NOT NULL) AS findings FROM x"
    )


RUN_AUDIT_SQL = _run_audit_sql()
