"""Allow and block decisions for pages, shared by all addresses that lead to the same page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.llm.components import connected_components
from genoframe.llm.scratch import Scratch

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Query parameters that say where a visitor came from, not which page is meant.
TRACKING = r"(?<=[?&])(utm_[^=&]*|ref|fbclid|gclid)(=[^&]*)?(&|$)"


def after_scheme(url: Column) -> Column:
    """What follows the first `://`; empty for null and for addresses without it."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(after_scheme(url), r"^[^/?#]*", 0), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    return F.regexp_extract(after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def page_key(url: Column) -> Column:
    """The address that usual redirects end at, null for an address without a host.

    Scheme, fragment, a leading `www.` or `m.`, a closing slash and tracking parameters do not tell pages apart.
    """
    rest = after_scheme(url)
    query = F.regexp_replace(F.regexp_extract(rest, r"^[^?#]*(\?[^#]*)", 1), TRACKING, "")
    page = F.concat(F.regexp_replace(host_of(url), r"^(www|m)\.(?=[^.]+\.)", ""), F.regexp_replace(path_of(url), "/$", ""),
                    F.regexp_replace(query, r"[?&]$", ""))
    return F.when(host_of(url) != "", page)


def resolved(target: Column, page: Column) -> Column:
    """The full address that a link with `target` on `page` leads to. Its scheme is always http, which no key depends on."""
    folder = F.concat(F.lit("/"), F.regexp_extract(path_of(page), r"^/(.*/)?", 1))
    joined = (F.when(target.startswith("/"), target).when(target.startswith("?"), F.concat(path_of(page), target))
              .otherwise(F.concat(folder, target)))
    path = F.regexp_extract(joined, r"^[^?#]*", 0)
    steps = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), lambda done, step: (
        F.when(step == ".", done).when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .otherwise(F.array_append(done, step))))
    local = F.concat(F.lit("http://"), host_of(page), F.array_join(steps, "/"), F.substring(joined, F.length(path) + 1, F.length(joined)))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target).when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.startswith("#"), page).when((target != "") & (host_of(page) != ""), local))


def declared_links(pages: DataFrame) -> DataFrame:
    """(a, b): page keys joined by a canonical link or a redirect that the page's HTML declares."""
    html = F.col("html")
    targets = F.array(
        F.regexp_extract(F.regexp_extract(html, r"(?i)<link\b[^>]*\brel=[\"']?canonical\b[^>]*>", 0), r"(?i)\bhref=[\"']?([^\"' >]+)", 1),
        F.regexp_extract(F.regexp_extract(html, r"(?i)<meta\b[^>]*\bhttp-equiv=[\"']?refresh\b[^>]*>", 0), r"(?i)\burl=[\"']?([^\"' >]+)", 1))
    found = pages.select("url", F.explode(targets).alias("target")).where("target != ''").select("url", resolved(F.col("target"), F.col("url")).alias("to"))
    return found.select(page_key(F.col("url")).alias("a"), page_key(F.col("to")).alias("b")).where("a is not null and b is not null and a != b")


def matching_rule(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `rule` and `action` of the longest rule that fits each row's host and path, null where none does.

    A rule fits its host and every subdomain if the path starts with the rule's. Each row is joined to the rules by
    the few endings of its host, so the list of rules may be long. Rows must be distinct in host and path.
    """
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    wanted = rules.select(F.col("host").alias("ending"), F.col("path").alias("start"), "action")
    fits = (addresses.select("host", "path", F.explode(endings).alias("ending")).join(wanted, "ending")
            .where(F.expr("startswith(path, start)"))
            .groupBy("host", "path").agg(F.max(F.struct(
                F.length(F.concat("ending", "start")).alias("length"),
                F.concat("ending", "start").alias("rule"), "action")).alias("best")))
    return addresses.join(fits, ["host", "path"], "left").select(addresses["*"], "best.rule", "best.action")


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page; `rules` has host, path and action (allow or block).

    A page with a rule gets that rule's verdict. Any other page shares the decisions of the addresses that redirects
    and canonical links connect it with: allowed if one of them is explicitly allowed, else blocked if one is blocked,
    else allowed. A null address, or one without `://`, has an empty host and path and stands for itself. Repeated rows
    are judged each; further columns are ignored.
    """
    scratch = Scratch(pages.sparkSession)
    url = F.col("url")
    parts = scratch.write(pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"),
                                       page_key(url).alias("key")), "addresses")
    ruled = scratch.write(matching_rule(parts.select("host", "path").where("host != ''").distinct(), rules)
                          .where("action is not null"), "ruled")
    groups = connected_components(declared_links(pages), scratch)
    decided = (parts.select("host", "path", "key").distinct().join(ruled, ["host", "path"])
               .join(groups.withColumnRenamed("node", "key"), "key", "left")
               .groupBy(F.coalesce("component", "key").alias("component"))
               .agg(F.when(F.max(F.col("action") == "allow"), "allow").otherwise("block").alias("shared")))
    # What a key inherits: through its component, or directly where no declared link touches it.
    by_key = (groups.withColumnRenamed("node", "key").join(decided, "component").select("key", "shared")
              .unionByName(decided.select(F.col("component").alias("key"), "shared")).distinct())
    # Addresses without a key must not meet in one task.
    alone = F.concat(F.lit(" "), F.col("page_id").cast("string"))
    return (parts.withColumn("key", F.coalesce("key", alone, F.lit(" ")))
            .join(ruled, ["host", "path"], "left").join(by_key, "key", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("action", "shared", F.lit("allow")).alias("verdict")))
