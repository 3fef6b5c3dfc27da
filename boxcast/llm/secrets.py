"""Secret scans backed by corpus-wide ownership frequency.

Patterns find candidate credentials in every text. Their hashed values are
then counted over the whole corpus by distinct owners and repositories: a
value that many owners carry is a copied documentation example, one that few
owners carry looks like a live credential. The counts label every candidate,
and they decide over bare tokens, which no key word introduces and which are
reported only if they look live.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from boxcast.llm.scratch import written
from boxcast.sources.tables import load

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "bare")
PATTERNS = {
    "assign": re.compile(
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(r"([0-9a-f]{24,})"),
    "bare": re.compile(r"((?=[A-Za-z_-]*[0-9])(?=[0-9a-z_-]*[A-Z])(?=[0-9A-Z_-]*[a-z])[A-Za-z0-9_-]{20,})"),
}
SHORTEST_VALUE = 6
SPAN = "struct<start:int,place:int,kind:string,end:int,value:bigint>"


def find_spans(text: str) -> list[dict]:
    """Candidates of every kind in ``text``, by start; bare tokens only where no other kind matched."""
    spans = []
    for place, kind in enumerate(KINDS):
        taken = [(s["start"], s["end"]) for s in spans] if kind == "bare" else []
        for m in PATTERNS[kind].finditer(text):
            if len(m[1]) < SHORTEST_VALUE or any(m.start() < end and start < m.end() for start, end in taken):
                continue
            value = int.from_bytes(hashlib.blake2b(m[1].encode(errors="replace"), digest_size=8).digest(), "little", signed=True)
            spans.append({"start": m.start(), "place": place, "kind": kind, "end": m.end(), "value": value})
    return sorted(spans, key=lambda s: (s["start"], s["place"]))


def scan(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with array column ``spans``: the candidates of the whole text."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            at = part.schema.get_field_index(text)
            found = [find_spans(t) if t else [] for t in part.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, SPANS)], names=[*part.schema.names, "spans"])

    schema = documents.limit(0).withColumn("spans", F.lit(None).cast(f"array<{SPAN}>")).schema
    return documents.mapInArrow(batches, schema)


SPANS = pa.list_(
    pa.struct([("start", pa.int32()), ("place", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("value", pa.int64())])
)


def label_secrets(
    documents: DataFrame, owner: str = "source", text: str = "text", example_owners: int = 5, keep: list[str] | None = None
) -> DataFrame:
    """``documents`` (or its columns ``keep``) with array column ``secrets``.

    Each entry has start and end in code points (end exclusive), kind, and
    whether it is an ``example``: its value stands with ``example_owners`` or
    more distinct owners. Exact copies of a text count as one repository, and
    ``repositories`` says how many distinct texts hold the value. Bare tokens
    that are examples are left out. Null and empty texts have no secrets; a
    null owner counts as one owner; repeated rows are labelled alike. A column
    that is called ``secrets`` already is left out.
    """
    keep = keep or [c for c in documents.columns if c != "secrets"]
    row = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"),
        F.coalesce(F.xxhash64(owner), F.lit(0)).alias("owner"),
        F.xxhash64(text).alias("repository"),
        F.col(f"`{text}`").alias("text"),
    )
    scanned = scan(row).drop("text").withColumn("row", F.monotonically_increasing_id())
    scanned = written(scanned, "secret-candidates")
    candidates = scanned.filter(F.size("spans") > 0).select("row", "owner", "repository", F.explode("spans").alias("span"))
    spread = candidates.groupBy(F.col("span.value").alias("value")).agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")
    )
    labelled = (
        candidates.withColumn("value", F.col("span.value"))
        .join(spread, "value")
        .withColumn("example", F.col("owners") >= example_owners)
        .filter((F.col("span.kind") != "bare") | ~F.col("example"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("span.start", "span.place", "span.kind", "span.end", "example", "repositories"))).alias("secrets"))
    )
    found = scanned.filter(F.size("spans") > 0).join(labelled, "row", "left")
    none = scanned.filter(F.size("spans") == 0).withColumn("secrets", F.lit(None).cast(labelled.schema["secrets"].dataType))
    columns = [F.col("document")[c].alias(c) for c in keep]
    return found.select(*columns, "secrets").unionByName(none.select(*columns, "secrets")).withColumn(
        "secrets", F.coalesce("secrets", F.array().cast(labelled.schema["secrets"].dataType))
    )


@F.pandas_udf(StringType())
def _masked(text: pd.Series, secrets: pd.Series) -> pd.Series:
    def mask(t: str, spans: list) -> str:
        parts, done = [], 0
        for s in spans:
            if s["start"] >= done:
                parts += [t[done : s["start"]], "[SECRET]"]
            done = max(done, s["end"])
        return "".join([*parts, t[done:]])

    return pd.Series([mask(t, s) for t, s in zip(text, secrets, strict=True)], dtype=object)


def redact(documents: DataFrame, owner: str = "source", text: str = "text") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``[SECRET]``; other rows stay as they are.

    Copied examples are masked too: a credential that leaked widely can't be told from one.
    """
    row = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), F.col(f"`{owner}`").alias("owner"), F.col(f"`{text}`").alias("text"))
    found = label_secrets(row, "owner", "text", keep=["document", "text"])
    secret = F.size("secrets") > 0
    masked = found.filter(secret).withColumn("text", _masked(F.col("text"), F.col("secrets"))).unionByName(found.filter(~secret))
    return masked.select([(F.col("text") if c == text else F.col("document")[c]).alias(c) for c in documents.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and how many look live or copied."""
    documents = load(spark, folder, "documents").select("doc_id", "source", "text")
    found = label_secrets(documents, keep=["doc_id"])
    count = lambda wanted: F.size(F.filter("secrets", wanted)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind).alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(of_kind, KINDS[:3]),
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] != "bare")), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
        count(lambda s: s["example"]).alias("n_examples"),
        count(lambda s: ~s["example"]).alias("n_live"),
    )
