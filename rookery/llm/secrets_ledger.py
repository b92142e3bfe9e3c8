"""Secret scans that read each text once per rule version: a blob ledger.

Texts are addressed by their SHA-256.  The ledger, a folder of committed scans,
knows which blobs were searched with which version of the rules.  A scan
searches only blobs that are new to the current rules, however many paths,
copies and historical versions share them, and joins findings back to all.
The ledger keeps where secrets are, never the secrets themselves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm import spans
from rookery.sources import fs

RULES = "2"
BASE = ["assign", "access", "hex"]
# Private key blocks and tokens with a well-known prefix; their kinds follow the base ones.
ADDED = ["key_block", "bearer"]
FINDINGS = "array<struct<start:int,end:int,kind:string>>"

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""


def findings(text: Column) -> Column:
    """All secrets in ``text``."""
    name = r"(?i)password|passwd|secret|token|api_?key"
    assign = F.filter(spans.found(text, "assign", ASSIGN, name),
                      lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 12)
    return F.concat(
        assign,
        spans.found(text, "access", "AKIA[A-Z0-9]{14,}+"),
        spans.found(text, "hex", "[0-9a-f]{16,}+"),
        spans.found(text, "key_block", "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
        spans.found(text, "bearer", r"\bBearer\x20[A-Za-z0-9._-]{20,}+"))


def _ledger(spark: SparkSession, store: str) -> DataFrame:
    schema = f"blob binary, rules string, findings {FINDINGS}"
    scans = [f"{store}/scans/{x}" for x in fs.names(spark, f"{store}/scans")]
    return spark.read.schema(schema).parquet(*scans) if scans else spark.createDataFrame([], schema)


def blob(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan(store: str, versions: DataFrame, rules: str = RULES) -> None:
    """Search the texts of ``versions (text)`` that ``rules`` haven't seen.

    The new findings appear in the ledger by one rename; a stopped scan leaves
    nothing there and a repeated one finds nothing to do.  A null text counts
    as an empty one.
    """
    spark = versions.sparkSession
    known = _ledger(spark, store).where(F.col("rules") == rules).select("blob")
    unseen = (versions.select(blob(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
              .dropDuplicates(["blob"]).join(known, "blob", "left_anti"))
    aside = f"{store}/aside-{uuid.uuid4().hex}"
    places = F.transform(findings(F.col("text")), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    unseen.select("blob", F.lit(rules).alias("rules"), places.alias("findings")).write.parquet(aside)
    if not spark.read.parquet(aside).isEmpty():
        fs.mkdirs(spark, f"{store}/scans")
        fs.rename(spark, aside, f"{store}/scans/{uuid.uuid4().hex}")


def findings_by_path(store: str, versions: DataFrame, path: str, rules: str = RULES) -> DataFrame:
    """``path, findings`` for each row of ``versions``, from the ledger alone.
    ``findings`` is null for texts that ``rules`` never saw."""
    known = _ledger(versions.sparkSession, store).where(F.col("rules") == rules).dropDuplicates(["blob"])
    return (versions.select(path, blob(F.col("text")).alias("blob"))
            .join(known.select("blob", "findings"), "blob", "left").select(path, "findings"))
