"""Ranking requests: validation, then one table or CSV folder per request.

A request row has ``run_id, requested_at, iterations, scope, source, sink``.
``source`` is a shell-style glob (``*`` and ``?`` over whole names, case
sensitive) choosing archives among the published ones.  Requests are checked
before any work; accepted ones are ranked together in one PageRank loop.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookery.operators.pagerank import save
from rookery.operators.ranking import rank_requests
from rookery.sources.pgn_files import read_pgn
from rookery.sources.sinks import check_table_name, read_csv, save_table, write_csv

RANKING_TAGS = [("Event", "event_tag"), ("White", "white"), ("Black", "black"), ("Result", "result")]
RANKING_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("innerPRgraph", T.DoubleType()),
    T.StructField("outerPRgraph", T.DoubleType()),
])


def glob_to_regex(glob: F.Column) -> F.Column:
    """Anchored Java regex for a glob: ``*`` any run, ``?`` one character,
    everything else literal."""
    escaped = F.regexp_replace(glob, r"([^A-Za-z0-9*?])", r"\\$1")
    pattern = F.regexp_replace(F.regexp_replace(escaped, r"\*", ".*"), r"\?", ".")
    return F.concat(F.lit("^"), pattern, F.lit(r"\z"))


def published_names(archives: DataFrame) -> list[str]:
    """Names of the published archives: the catalogue holds one row per
    monthly file, so the list is small."""
    return [r["archive"] for r in archives.where(F.col("published_at").isNotNull())
            .select("archive").orderBy("archive").collect()]


def validate(runs: DataFrame, archives: DataFrame) -> DataFrame:
    """``run_id, accepted, reason, matched_archives, table_name`` per request.

    Checks in order, the first failure giving the reason: ``iterations``
    (null or below 1), ``scope`` (null or not only ASCII letters, digits and
    underscores; the empty scope passes), ``source`` (matches no published
    archive).  Accepted table requests name ``ranking<iterations><scope>``.
    """
    names = published_names(archives)
    catalogue = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    rx = glob_to_regex(F.col("source"))
    matched = F.size(F.filter(catalogue, lambda n: F.regexp_like(n, rx)))
    reason = (F.when(F.col("iterations").isNull() | (F.col("iterations") < 1), "iterations")
              .when(F.col("scope").isNull() | ~F.col("scope").rlike(r"^[A-Za-z0-9_]*\z"), "scope")
              .when(matched == 0, "source"))
    checked = runs.select("run_id", "requested_at", "iterations", "scope", "source", "sink",
                          reason.alias("reason"), matched.cast("int").alias("matched_archives"))
    accepted = F.col("reason").isNull()
    table = F.when(accepted & (F.col("sink") == "table"),
                   F.concat(F.lit("ranking"), F.col("iterations").cast("string"), F.col("scope")))
    return checked.select("run_id", accepted.alias("accepted"), "reason", "matched_archives",
                          table.alias("table_name"), "requested_at", "iterations", "scope",
                          "source", "sink")


def accepted_requests(runs: DataFrame, archives: DataFrame, sink: str) -> list[dict]:
    """Accepted requests with the given sink, each with its matched archives."""
    names = published_names(archives)
    checked = validate(runs, archives).where(F.col("accepted") & (F.col("sink") == sink))
    rx = glob_to_regex(F.col("source"))
    catalogue = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    rows = checked.select("run_id", "requested_at", "iterations", "scope", "table_name",
                          F.filter(catalogue, lambda n: F.regexp_like(n, rx)).alias("archives")).collect()
    return [r.asDict() for r in rows]


def _files(folder: str, archives: list[str]) -> list[str]:
    return [os.path.join(folder, a) for a in archives]


def rank_accepted(spark: SparkSession, files_folder: str, requests: list[dict]) -> DataFrame:
    """Rank every request over the archive files it matched (one loop)."""
    needed = sorted({a for r in requests for a in r["archives"]})
    if not needed:
        return spark.createDataFrame(
            [], "key string, name string, innerPRgraph double, outerPRgraph double")
    records = read_pgn(spark, _files(files_folder, needed), tags=RANKING_TAGS)
    return rank_requests(records, requests)


def ranking_table_load(spark: SparkSession, files_folder: str, runs: DataFrame,
                       archives: DataFrame, table_root: str | None = None) -> DataFrame:
    """Write one table per accepted table request and return them all.

    When several accepted requests name the same table, the latest
    ``requested_at`` wins (later ties by run_id).  Each table is replaced.
    Every request's check (accepted or the reason it is rejected) is written
    beside the tables, as ``rankingRequestChecks`` or ``table_root/_request_checks``.
    With ``table_root`` every table is a Parquet folder ``table_root/<name>``,
    where names keep their case; otherwise tables go to the session catalog,
    which folds case, so names differing only in case are refused there.
    Returns ``table_name, name, innerPRgraph, outerPRgraph``.
    """
    checks = validate(runs, archives).select(
        "run_id", "accepted", "reason", "matched_archives", "table_name")
    if table_root is None:
        save_table(checks, "rankingRequestChecks")
    else:
        checks.write.mode("overwrite").parquet(f"{table_root.rstrip('/')}/_request_checks")
    reqs = accepted_requests(runs, archives, "table")
    latest: dict[str, dict] = {}
    for r in sorted(reqs, key=lambda r: (r["requested_at"], r["run_id"])):
        latest[r["table_name"]] = r
    chosen = [dict(r, key=r["table_name"]) for r in latest.values()]
    if table_root is None:
        folded = [n.lower() for n in latest]
        clash = sorted({n for n in latest if folded.count(n.lower()) > 1})
        if clash:
            raise ValueError(f"table names differ only in case: {clash}; pass table_root")
    ranked = rank_accepted(spark, files_folder, chosen)
    if chosen:
        ranked = save(ranked, "request-scores", partition_by=["key"])
    written = []
    for r in chosen:
        name = check_table_name(r["table_name"])
        rows = ranked.where(F.col("key") == name).drop("key")
        if table_root is None:
            save_table(rows, name)
        else:
            rows.write.mode("overwrite").parquet(f"{table_root.rstrip('/')}/{name}")
        written.append(name)
    out = []
    for name in written:
        t = (spark.table(name) if table_root is None
             else spark.read.parquet(f"{table_root.rstrip('/')}/{name}"))
        out.append(t.select(F.lit(name).alias("table_name"), "*"))
    if not out:
        return spark.createDataFrame(
            [], "table_name string, name string, innerPRgraph double, outerPRgraph double")
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


def ranking_csv_export(spark: SparkSession, files_folder: str, runs: DataFrame,
                       archives: DataFrame, out_folder: str) -> DataFrame:
    """Write each accepted CSV request into ``out_folder/<run_id>`` and read
    them back: ``run_id, name, innerPRgraph, outerPRgraph``."""
    reqs = [dict(r, key=f"run{r['run_id']}") for r in accepted_requests(runs, archives, "csv")]
    ranked = rank_accepted(spark, files_folder, reqs)
    if reqs:
        ranked = save(ranked, "request-scores", partition_by=["key"])
    out = []
    for r in reqs:
        folder = os.path.join(out_folder, str(r["run_id"]))
        write_csv(ranked.where(F.col("key") == r["key"]).drop("key"), folder)
        out.append(read_csv(spark, folder, RANKING_SCHEMA)
                   .select(F.lit(r["run_id"]).cast("bigint").alias("run_id"), "*"))
    if not out:
        return spark.createDataFrame(
            [], "run_id bigint, name string, innerPRgraph double, outerPRgraph double")
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result
