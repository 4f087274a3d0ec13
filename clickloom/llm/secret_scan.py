"""Incremental secret scanning backed by a ledger of content-addressed blobs, using only DataFrame functions.

Each version of each path is identified by the SHA-256 of its text. The ledger stores one row per
scanned (blob, rule version) pair, with the matched spans but never the secrets themselves.
A scan processes only the pairs missing from the ledger, then joins the findings back to all paths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.columns import make_struct, unused_column_name, text_or_empty
from clickloom.llm.spans import SPANS_SCHEMA, find_matches
from clickloom.operators.joins import can_broadcast, lookup
from clickloom.session import materialize
from clickloom.sources.files import Folder

_LEDGER_SCHEMA = (
    "blob binary, rule_version long, found array<struct<start: int, end: int>>"
)

# Conservative estimate of one blob's size in a join hash table, excluding its rule versions.
_BLOB_BYTES = 256


@dataclass(frozen=True)
class Rule:
    """Finds leftmost non-overlapping matches of a Java regex whose `group` has at least `least_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1

    @property
    def version(self) -> int:
        """Hash of the matching parameters, so that editing a rule automatically triggers a rescan."""
        digest = hashlib.sha256(
            f"{self.group}:{self.least_length}:{self.pattern}".encode()
        ).digest()
        return int.from_bytes(digest[:8], signed=True)

    def findings(self, text: Column) -> Column:
        def meets_min_length(match: Column) -> Column:
            value = (
                F.regexp_extract(match["value"], self.pattern, self.group)
                if self.group
                else match["value"]
            )
            return F.length(value) >= self.least_length

        valid_matches = F.filter(find_matches(text, self.pattern), meets_min_length)
        return F.transform(
            valid_matches,
            lambda match: make_struct(start=match["start"], end=match["end"]),
        )


# Assignments to credential-like names, cloud access key ids, and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials identifiable by their format alone.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{1,32}-----)?",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("bearer", r"Bearer [\w.~+/-]{20,}+=*"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
    Rule(
        "service_token",
        r"(?=[gxs])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk_live_)[\w-]{20,}+",
    ),
)

RULES = BASE_RULES + FORMAT_RULES


class BlobLedger:
    """Append-only Parquet table of scan results.

    Each row is self-contained and duplicates are harmless, so interrupted or concurrent scans
    leave the ledger consistent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def entries(self) -> DataFrame:
        paths = [self.path] if Folder(self.spark, self.path).names() else []
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)

    def scan(self, docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
        """Replace `text` with the `spans` of detected secrets, ordered by start and then by rule.

        The other columns identify where a text occurs, such as path and commit or a doc_id, and may
        be null. Duplicate rows are preserved. Null and empty texts share one blob with no secrets.
        Texts are scanned in full. Empty input produces empty output.
        """
        blob_col = unused_column_name(docs, "blob")
        blob_hash = F.unhex(F.sha2(text_or_empty(), 256))
        locations = materialize(
            docs.withColumn(blob_col, blob_hash).drop("text", "spans"), "blob-places"
        )
        blobs = locations.select(F.col(blob_col).alias("blob")).distinct()
        self._catch_up(
            docs.select(blob_hash.alias("blob"), text_or_empty().alias("text")),
            blobs,
            rules,
        )
        findings = lookup(
            locations,
            self._spans(rules).withColumnRenamed("blob", blob_col),
            [blob_col],
        ).drop(blob_col)
        return findings.withColumn(
            "spans", F.coalesce("spans", F.array().cast(SPANS_SCHEMA))
        )

    def _catch_up(
        self, texts: DataFrame, blobs: DataFrame, rules: Sequence[Rule]
    ) -> None:
        rules_by_version = {rule.version: rule for rule in rules}
        current_entries = self.entries().filter(
            F.col("rule_version").isin(list(rules_by_version))
        )
        scanned = current_entries.groupBy("blob").agg(
            F.collect_set("rule_version").alias("done")
        )
        missing_versions = F.array_except(
            F.lit(list(rules_by_version)), F.coalesce("done", F.array())
        )
        pending = (
            blobs.join(scanned, "blob", "left")
            .select("blob", missing_versions.alias("unseen"))
            .filter(F.size("unseen") > 0)
        )
        pending = materialize(pending, "due-blobs")
        if not (n_pending := pending.count()):
            return
        if can_broadcast(n_pending * _BLOB_BYTES):
            # A broadcast semi join keeps already scanned texts out of the shuffle.
            texts = texts.join(F.broadcast(pending.select("blob")), "blob", "left_semi")
        pending_texts = texts.dropDuplicates(["blob"]).join(pending, "blob")

        def build_entry(rule: Rule) -> Column:
            scan_result = make_struct(
                rule_version=F.lit(rule.version), found=rule.findings(F.col("text"))
            )
            return F.when(F.array_contains("unseen", rule.version), scan_result)

        entries = pending_texts.select(
            "blob",
            F.inline(
                F.array_compact(F.array(*map(build_entry, rules_by_version.values())))
            ),
        )
        entries.write.mode("append").parquet(self.path)

    def _spans(self, rules: Sequence[Rule]) -> DataFrame:
        """Return the sorted spans of each blob that has findings for the given rule versions."""

        def get_rule_label(rank: int, rule: Rule) -> Column:
            return F.when(
                F.col("rule_version") == rule.version,
                make_struct(rank=F.lit(rank), kind=F.lit(rule.kind)),
            )

        labels = F.array_compact(
            F.array(*(get_rule_label(rank, rule) for rank, rule in enumerate(rules)))
        )
        findings = (
            self.entries()
            .filter(F.size("found") > 0)
            .select("blob", "found", F.inline(labels))
        )
        spans = F.transform(
            "found", lambda span: F.struct(span["start"], "rank", span["end"], "kind")
        ).cast(SPANS_SCHEMA)
        return findings.groupBy("blob").agg(
            F.sort_array(F.flatten(F.collect_set(spans))).alias("spans")
        )
