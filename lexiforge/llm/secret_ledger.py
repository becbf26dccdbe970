"""Scanning every version of every file for secrets, each content once.

Contents are addressed by their SHA-256.  A ledger, a Parquet table that only
grows, holds the findings of each pair of content and rule version.  A scan
reads only pairs that the ledger lacks, adds them, and joins the findings back
to all paths, so copies and later runs cost no scan.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..session import fresh_dir
from .batches import as_strings, pieces

SPANS = "array<struct<kind:string,start:int,stop:int>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

# A change of these rules needs a new version, or contents in the ledger keep their old findings.
RULE_VERSION = "1"
ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END (?:[A-Z]+ ){0,3}PRIVATE KEY-----)?")
ASSIGNED_LENGTH = 12
KINDS = ("assign", "access", "hex", "private_key")


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, stop) by start, then kind; positions count characters."""
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= ASSIGNED_LENGTH]
    for kind, rule in (("access", ACCESS_KEY), ("hex", HEX_RUN), ("private_key", PRIVATE_KEY)):
        found += [(kind, *m.span()) for m in rule.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _scan(texts: pa.Array) -> pa.Array:
    found = (find_secrets(t) for piece in pieces(texts) for t in as_strings(piece))
    return pa.array([[dict(zip(("kind", "start", "stop"), f)) for f in fs] for fs in found], SPANS_ARROW)


def read_ledger(df: DataFrame, ledger: str) -> DataFrame:
    """The ledger's rows (blob, rules, findings); a ledger that does not exist yet is empty."""
    spark = df.sparkSession
    try:
        return spark.read.schema(f"blob string, rules string, findings {SPANS}").parquet(ledger)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"blob string, rules string, findings {SPANS}")


def scan_new_blobs(versions: DataFrame, ledger: str, rules: str = RULE_VERSION) -> DataFrame:
    """Brings the ledger up to date with all texts of ``versions`` and returns its rows for ``rules``."""
    blobs = versions.select(blob_of("text").alias("blob"), "text")
    seen = read_ledger(versions, ledger).where(F.col("rules") == rules)
    unseen = blobs.join(seen.select("blob"), "blob", "left_anti").dropDuplicates(["blob"])
    found = unseen.select("blob", F.lit(rules).alias("rules"), arrow_udf(_scan, SPANS)("text").alias("findings"))
    found.write.mode("append").parquet(ledger)
    # A run that broke off after writing may have left a blob twice.
    return read_ledger(versions, ledger).where(F.col("rules") == rules).dropDuplicates(["blob"])


def blob_of(text: str) -> Column:
    """The address of a content.  A null text is an empty one."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def scan_versions(versions: DataFrame, key: str, ledger: str | None = None, rules: str = RULE_VERSION) -> DataFrame:
    """(key, blob, findings) for every row of ``versions``, whose ``key`` is its path and ``text`` its content.

    Without a ``ledger`` a new one is made below the checkpoint folder.
    """
    known = scan_new_blobs(versions, ledger or fresh_dir(versions.sparkSession, "secret-ledger"), rules)
    paths = versions.select(key, blob_of("text").alias("blob"))
    return paths.join(known.select("blob", "findings"), "blob").select(key, "blob", "findings")
