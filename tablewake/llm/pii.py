"""PII detection using format rules, with further identifiers bootstrapped from their context.

Well-formed email addresses, IP addresses, card numbers and phone numbers are the *seeds*. Any other token that
could identify someone is a *candidate*. The words around both are lexical *patterns*, such as ``call me at _``.
Patterns and instances form a graph that is scored iteratively, as in Snowball (Agichtein and Gravano, 2000): a
pattern is trusted if most of its instances are known, and a candidate matching a trusted pattern becomes known.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline_outer,
    lit,
    lower,
    product,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from tablewake.llm.documents import ROW_KEY, join_annotations, row_key, sanitize_text
from tablewake.llm.runtime import Scratch, make_arrow_udf, settle, materialize_lookup

SEED_KINDS = ("email", "ip", "card", "phone")
CONTEXTUAL = "contextual"

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_MENTIONS_SCHEMA = "array<struct<kind: string, start: int, end: int, value: string, patterns: array<string>>>"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
# The lookbehind does not affect the matches. It avoids retrying at every position in a long run of digits.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A token may contain connecting punctuation, and spaces or parentheses between groups of digits.
_TOKEN = re.compile(
    r"(?:[+@(](?=[0-9])|@)?\w++(?:(?:[@./+-]|(?<=[0-9])(?:\)? \(?|[()])(?=[0-9]))\w++)*+"
)
_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]")
_CONTEXT_CHARACTERS = 64
_MIN_CANDIDATE_LENGTH = 6
_MIN_CANDIDATE_DIGITS = 2


@dataclass(frozen=True)
class BootstrapOptions:
    rounds: int = 3
    # Thresholds for trusting a pattern: its number of distinct known instances, and the fraction that are known.
    min_support: int = 3
    min_confidence: float = 0.6


def find_pii(
    docs: DataFrame, options: BootstrapOptions = BootstrapOptions()
) -> DataFrame:
    """Add PII ``spans``: ``kind``, ``start`` and exclusive ``end`` in code points, ordered by kind and then start.

    The kinds are the four ``SEED_KINDS``, whose spans may overlap, followed by ``contextual``. Once discovered, an
    identifier is marked wherever it occurs. Scores count distinct instances, so duplicate texts and rows add no
    weight, and thresholds are inclusive. All rows are preserved, and a null text has no spans. Runtime is linear in
    text length. Ids may be null or duplicated, an existing ``spans`` column is overwritten, and empty input gives
    empty output.
    """
    with Scratch(docs.sparkSession) as scratch:
        mentions = scratch.keep(_extract_mentions(docs))
        known_instances, _ = _run_bootstrap(mentions, options, scratch)
        kind_rank = array_position(lit([*SEED_KINDS, CONTEXTUAL]), col("kind"))
        sorted_spans = sort_array(
            collect_set(struct(kind_rank, struct("kind", "start", "end").alias("span")))
        )
        doc_spans = (
            mentions.join(known_instances, "instance", "left_semi")
            .groupBy(*ROW_KEY)
            .agg(sorted_spans["span"].alias("spans"))
        )
        annotations = materialize_lookup(doc_spans)
    return join_annotations(docs, annotations).withColumn(
        "spans", coalesce("spans", array().cast(_SPANS_SCHEMA))
    )


def trusted_patterns(
    docs: DataFrame, options: BootstrapOptions = BootstrapOptions()
) -> DataFrame:
    """Return each ``pattern`` that ``find_pii`` trusts in its last round, with ``support`` and ``confidence``."""
    with Scratch(docs.sparkSession) as scratch:
        return settle(
            _run_bootstrap(scratch.keep(_extract_mentions(docs)), options, scratch)[1]
        )


def redact(docs: DataFrame) -> DataFrame:
    """Replace the ``spans`` in each ``text`` with a placeholder for their kind, such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. Null texts and texts without spans are unchanged.
    """

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
        return pa.array(
            [
                text and "".join(_redacted_pieces(text, text_spans))
                for text, text_spans in rows
            ],
            pa.string(),
        )

    text_with_pii = when(size("spans") > 0, sanitize_text())
    redacted_text = make_arrow_udf(docs.sparkSession, redact_batch, "string")(
        text_with_pii, "spans"
    )
    return docs.withColumn("text", coalesce(redacted_text, "text"))


def _redacted_pieces(text: str, spans: list[dict]) -> Iterator[str]:
    cursor = 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            yield f"{text[cursor : span['start']]}<{span['kind'].upper()}>"
        cursor = max(cursor, span["end"])
    yield text[cursor:]


def _run_bootstrap(
    mentions: DataFrame, options: BootstrapOptions, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the known instances, including seeds, and the patterns trusted in the last round."""
    edges = scratch.keep(
        mentions.select("instance", explode("patterns").alias("pattern")).distinct()
    )
    seeds = mentions.where(col("kind") != CONTEXTUAL).select("instance").distinct()
    known_instances = scratch.keep(seeds.withColumn("belief", lit(1.0)))
    patterns = _score_patterns(edges, known_instances, options)
    for _ in range(options.rounds):
        patterns = scratch.keep(_score_patterns(edges, known_instances, options))
        evidence = edges.join(known_instances, "instance", "left_anti").join(
            patterns, "pattern"
        )
        new_instances = scratch.keep(
            evidence.groupBy("instance").agg(
                (1 - product(1 - col("confidence"))).alias("belief")
            )
        )
        if new_instances.isEmpty():
            break
        known_instances = known_instances.union(new_instances)
    return known_instances, patterns


def _score_patterns(
    edges: DataFrame, known_instances: DataFrame, options: BootstrapOptions
) -> DataFrame:
    """Score patterns and return those that meet the support and confidence thresholds.

    Confidence is smoothed with one extra unknown instance to penalize patterns with few examples.
    """
    # Sum as decimals so the result does not depend on row order.
    confidence = F.sum(col("belief").cast("decimal(7,6)")).cast("double") / (
        count("*") + 1
    )
    scored = edges.join(known_instances, "instance", "left").groupBy("pattern")
    scored = scored.agg(
        count("belief").alias("support"), confidence.alias("confidence")
    )
    return scored.where(
        (col("support") >= options.min_support)
        & (col("confidence") >= options.min_confidence)
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per seed or candidate mention. Its value is kept only as a hash, in ``instance``."""
    arrow_type = to_arrow_type(DataType.fromDDL(_MENTIONS_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        prefiltered = pc.if_else(pc.match_substring_regex(texts, "[0-9@]"), texts, "")
        return pa.array(
            [
                list(_iter_mentions(text)) if text else []
                for text in prefiltered.to_pylist()
            ],
            arrow_type,
        )

    doc_mentions = docs.select(
        *row_key(),
        make_arrow_udf(docs.sparkSession, scan_batch, _MENTIONS_SCHEMA)(
            sanitize_text()
        ).alias("found"),
    )
    # With a non-outer generator, Spark would infer a filter that rescans every text in a second worker.
    mentions = doc_mentions.select(*ROW_KEY, inline_outer("found")).where(
        "kind IS NOT NULL"
    )
    return mentions.withColumn("instance", xxhash64(lower("value"))).drop("value")


def _iter_mentions(text: str) -> Iterator[tuple]:
    seed_mask = bytearray(len(text))
    for kind, start, end in seed_spans(text):
        seed_mask[start:end] = b"\1" * (end - start)
        yield kind, start, end, text[start:end], _extract_context_patterns(
            text, start, end
        )
    for match in _TOKEN.finditer(text):
        if _is_pii_candidate(match[0]) and seed_mask.find(1, *match.span()) < 0:
            yield CONTEXTUAL, *match.span(), match[0], _extract_context_patterns(
                text, *match.span()
            )


def _is_pii_candidate(token: str) -> bool:
    if len(token) < _MIN_CANDIDATE_LENGTH or token.isalpha():
        return False
    return "@" in token or len(_extract_digits(token)) >= _MIN_CANDIDATE_DIGITS


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Build patterns from the one, two or three tokens before a span, one on each side, and the two after it.

    Patterns without an alphabetic token are dropped.
    """
    sides = (
        text[max(start - _CONTEXT_CHARACTERS, 0) : start],
        text[end : end + _CONTEXT_CHARACTERS],
    )
    left, right = (
        _CONTEXT_TOKEN.findall(re.sub("[0-9]+", "0", side.lower())) for side in sides
    )
    contexts = [
        (left[-1:], []),
        (left[-2:], []),
        (left[-3:], []),
        (left[-1:], right[:1]),
        ([], right[:2]),
    ]
    return sorted(
        {
            " ".join([*before, "_", *after])
            for before, after in contexts
            if any(map(str.isalpha, before + after))
        }
    )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    if not 13 <= len(digits) <= 19:
        return False
    doubled = "".join(str(2 * int(digit)) for digit in digits[1::2])
    return sum(map(int, digits[::2] + doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by expanding from each @. Trying every start position would be quadratic on long words."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def seed_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind. Invalid matches are dropped, not retried."""
    for start, end in _email_spans(text):
        yield "email", start, end
    for kind, regex, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        for match in regex.finditer(text):
            if is_valid(match[0]):
                yield kind, *match.span()
