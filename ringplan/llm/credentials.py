"""Detect credentials in text, including multi-part credentials that are recognizable only by proximity.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong parts are unambiguous and always
reported. Weak parts, such as a user name, an address or a high-entropy string, are common in ordinary text. They are
reported only when a secret appears near an identifier or an endpoint in the same scope.
"""

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ringplan.llm.corpus import sanitize_text
from ringplan.workspace import materialize


@dataclass(frozen=True)
class CredentialRule:
    """A detection rule for one kind of credential part.

    The pattern must be valid in both Python and RE2; character classes and case folding are ASCII-only. The reported
    span is the `part` group, defaulting to the whole match. The `value` group, defaulting to that span, must have at
    least `min_length` characters and `min_entropy` bits per character.
    """

    kind: str
    role: Literal["identifier", "secret", "endpoint"]
    pattern: str
    min_length: int = 1
    min_entropy: float = 0.0
    strong: bool = False

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            part_group = match.re.groupindex.get("part", 0)
            value = match[match.re.groupindex.get("value", part_group)]
            if len(value) >= self.min_length and _entropy(value) >= self.min_entropy:
                yield match.span(part_group)


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_URL_TOKEN_PATTERN = r"[A-Za-z0-9._~%!$&*+=-]{1,128}"

RULES = (
    CredentialRule(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}(?P<value>[A-Za-z0-9+/_.=-]+)",
        min_length=6,
        strong=True,
    ),
    CredentialRule("access", "identifier", r"AKIA[A-Z0-9]{16,}", strong=True),
    CredentialRule("hex", "secret", r"[0-9a-f]{24,}", strong=True),
    CredentialRule("session_id", "identifier", r"\bASIA[A-Z0-9]{16}\b"),
    CredentialRule(
        "user",
        "identifier",
        rf"(?i)(user(_?name|_?id)?|login|(account|app|client|key)_?id){_ASSIGNMENT_PATTERN}(?P<value>[\w.@-]+)",
        2,
    ),
    CredentialRule(
        "url_user",
        "identifier",
        rf"://(?P<part>{_URL_TOKEN_PATTERN}):{_URL_TOKEN_PATTERN}@",
    ),
    CredentialRule(
        "url_password",
        "secret",
        rf"://({_URL_TOKEN_PATTERN})?:(?P<part>{_URL_TOKEN_PATTERN})@",
    ),
    CredentialRule(
        "url",
        "endpoint",
        rf"://(({_URL_TOKEN_PATTERN})?(:{_URL_TOKEN_PATTERN})?@)?(?P<part>[\w.-]*\w(:\d+)?(/[\w./%-]*)?)",
    ),
    CredentialRule(
        "host",
        "endpoint",
        rf"(?i)(host(_?name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?P<value>[\w-]+(\.[\w-]+)+|localhost)(:\d+)?",
    ),
    CredentialRule("socket", "endpoint", r"\b\d{1,3}(\.\d{1,3}){3}:\d{2,5}\b"),
    CredentialRule(
        "passcode",
        "secret",
        rf"""(?i)(pass(word|wd|phrase)|pwd|\bpass|\bpin){_ASSIGNMENT_PATTERN}(?P<value>[^\x00-\x20"',;]+)""",
        4,
    ),
    CredentialRule("opaque", "secret", r"[A-Za-z0-9+/_-]{24,}={0,2}", min_entropy=4.2),
)

# Scope delimiters: a blank line, a [section] header, a horizontal rule, a code fence, or the boundary between two JSON
# objects.
_SCOPE_BREAK = re.compile(
    r"\n[ \t\r]*(?=\n|\[[^\]\n]{1,200}\][ \t\r]*\n|---|```)|\}\s*(?:,\s*)?\{"
)
_PARTS_SCHEMA = "parts array<struct<start: int, rule: int, end: int, kind: string, role: string, strong: boolean, scope: int>>"


def find_credentials(
    docs: DataFrame, rules: Sequence[CredentialRule] = RULES, max_gap: int = 200
) -> DataFrame:
    """Return one row per input row with `doc_id` and its `findings`, sorted by start and then by rule.

    A finding has a `start` and an exclusive `end` in code points, its rule's `kind`, `role` and `strong`, and its
    `partners`: the complementary parts in the same scope that are at most `max_gap` code points away. Secret values
    are never copied out of the text, and only spans are shuffled.

    Null and empty texts have no findings, and texts are never truncated. Rows are processed independently, even with
    duplicate or null ids. Other columns are ignored, and empty input produces empty output.
    """
    scanned = materialize(
        _scan_documents(docs, rules).withColumn("row", monotonically_increasing_id()),
        "credential-parts",
    )
    with_partners = _join_nearby_parts(scanned.select("row", inline("parts")), max_gap)
    finding = struct("start", "rule", "end", "kind", "role", "strong", "partners")
    reported = with_partners.where(col("strong") | (size("partners") > 0))
    findings = reported.groupBy("row").agg(
        sort_array(collect_list(finding)).alias("findings")
    )
    return scanned.join(findings, "row", "left").select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )


def _entropy(value: str) -> float:
    return sum(
        count / len(value) * math.log2(len(value) / count)
        for count in Counter(value).values()
    )


def _find_parts(text: str, rules: dict[int, CredentialRule]) -> Iterator[tuple]:
    """Yield all strong parts, plus weak parts that aren't fully covered by matches of earlier rules."""
    scope_breaks = [match.end() for match in _SCOPE_BREAK.finditer(text)]
    covered = bytearray(len(text))
    for rule_index, rule in rules.items():
        for start, end in rule.spans(text):
            if rule.strong or 0 in covered[start:end]:
                covered[start:end] = b"\1" * (end - start)
                yield start, rule_index, end, rule.kind, rule.role, rule.strong, bisect_right(
                    scope_breaks, start
                )


def _scan_documents(docs: DataFrame, rules: Sequence[CredentialRule]) -> DataFrame:
    texts = docs.select(col("doc_id").alias("doc_id"), sanitize_text().alias("text"))
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_PARTS_SCHEMA)])
    parts_type = to_arrow_type(schema["parts"].dataType)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Prefilter with Arrow's linear-time regex engine, then rerun only the matching rules to get positions.
            rules_by_row = defaultdict(dict)
            for rule_index, rule in enumerate(rules):
                for row in pc.indices_nonzero(
                    pc.match_substring_regex(batch["text"], rule.pattern)
                ).to_pylist():
                    rules_by_row[row][rule_index] = rule
            parts_by_row = {
                row: list(_find_parts(batch["text"][row].as_py(), row_rules))
                for row, row_rules in rules_by_row.items()
            }
            parts = pa.array(
                [parts_by_row.get(row, []) for row in range(len(batch))], parts_type
            )
            yield batch.drop_columns("text").append_column("parts", parts)

    return texts.mapInArrow(scan_batches, schema)


def _join_nearby_parts(parts: DataFrame, max_gap: int) -> DataFrame:
    """Interval-join the parts within each scope. Positions are binned so that only nearby parts are compared."""

    def explode_bins(padding: int) -> Column:
        bounds = (greatest(col("start") - padding, lit(0)), col("end") + padding)
        return explode(
            sequence(*(floor(bound / (2 * max_gap + 1)) for bound in bounds))
        )

    left = parts.withColumn("bin", explode_bins(max_gap)).alias("own")
    partner = struct("start", "end", "kind", "role").alias("partner")
    right = parts.select("row", "scope", explode_bins(0).alias("bin"), partner).alias(
        "other"
    )
    gap = greatest(
        col("partner.start") - col("own.end"), col("own.start") - col("partner.end")
    )
    is_complementary = (col("own.role") == "secret") != (
        col("partner.role") == "secret"
    )
    key_conditions = [
        col(f"own.{name}") == col(f"other.{name}") for name in ("row", "scope", "bin")
    ]
    return (
        left.join(
            right, [*key_conditions, is_complementary, gap.between(0, max_gap)], "left"
        )
        .groupBy(*(f"own.{name}" for name in parts.columns))
        .agg(sort_array(collect_set("partner")).alias("partners"))
    )
