"""CIGAR parsing and walking as JVM-side higher-order expressions.

Every helper returns a Column built from SQL text so the work stays inside the
executor JVM (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REF_OPS = "('M','D','N','=','X')"
QUERY_OPS = "('M','I','S','=','X')"
MATCH_OPS = "('M','=','X')"
CLIP_OPS = "('S','H')"

OPS_TYPE = "array<struct<len:int,op:string>>"


def ops_expr(cigar: str = "cigar") -> str:
    return (
        f"transform(regexp_extract_all({cigar}, '([0-9]+[MIDNSHP=X])', 1), "
        "t -> named_struct('len', cast(substring(t, 1, length(t) - 1) as int), "
        "'op', substring(t, length(t), 1)))"
    )


def cigar_ops(cigar: str = "cigar") -> Column:
    """CIGAR text to array<struct<len, op>>; null stays null."""
    return F.when(F.col(cigar).isNotNull(), F.expr(ops_expr(cigar)))


def span_expr(ops: str, kinds: str) -> str:
    return f"aggregate({ops}, 0, (a, o) -> a + if(o.op in {kinds}, o.len, 0))"


def ref_span(ops: str = "ops") -> Column:
    return F.expr(span_expr(ops, REF_OPS))


def query_span(ops: str = "ops") -> Column:
    return F.expr(span_expr(ops, QUERY_OPS))


def _edge_clip_expr(ops: str) -> str:
    return (
        f"aggregate({ops}, named_struct('s', 0, 'd', false), "
        f"(a, o) -> if(not a.d and o.op in {CLIP_OPS}, named_struct('s', a.s + o.len, 'd', false), "
        "named_struct('s', a.s, 'd', true)), a -> a.s)"
    )


def leading_clip(ops: str = "ops") -> Column:
    return F.expr(_edge_clip_expr(ops))


def trailing_clip(ops: str = "ops") -> Column:
    return F.expr(_edge_clip_expr(f"reverse({ops})"))


def count_ops(ops: str, kinds: str) -> Column:
    return F.expr(f"size(filter({ops}, o -> o.op in {kinds}))")


def walk_expr(ops: str = "ops") -> str:
    """Each op with its 0-based read offset `q` and reference offset `r` where it starts."""
    return (
        f"aggregate({ops}, named_struct('q', 0, 'r', 0, "
        "'out', cast(array() as array<struct<op:string,len:int,q:int,r:int>>)), "
        f"(a, o) -> named_struct('q', a.q + if(o.op in {QUERY_OPS}, o.len, 0), "
        f"'r', a.r + if(o.op in {REF_OPS}, o.len, 0), "
        "'out', concat(a.out, array(named_struct('op', o.op, 'len', o.len, 'q', a.q, 'r', a.r))))"
        ", a -> a.out)"
    )


def with_spans(df, cigar: str = "cigar", pos: str = "pos"):
    """Add ops, ref_span, query_span, leading_clip, trailing_clip and end (pos + ref_span - 1)."""
    return (
        df.withColumn("ops", cigar_ops(cigar))
        .withColumn("ref_span", ref_span("ops"))
        .withColumn("query_span", query_span("ops"))
        .withColumn("leading_clip", leading_clip("ops"))
        .withColumn("trailing_clip", trailing_clip("ops"))
        .withColumn("end", F.col(pos) + F.col("ref_span") - 1)
    )
