"""All addresses, card numbers, phone numbers and handles in this module are synthetic test data."""

import hashlib
import random
import re

from tablewake.llm import queries
from tablewake.llm.pii import (
    CONTEXTUAL,
    SEED_KINDS,
    BootstrapOptions,
    find_pii,
    redact,
    seed_spans,
    trusted_patterns,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_document_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, candidate: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def make_contact_pages() -> list[tuple]:
    """Build rows where seed phone numbers bootstrap one context pattern and the handles it matches bootstrap another."""
    phrases = [f"please ring +1 555 010 {n:04d}" for n in range(30)] + [
        f"please ring handle{n}0" for n in range(6)
    ]
    phrases += [f"chat name handle{n}0" for n in range(6)] + [
        "chat name unseen77",
        "unseen77",
    ]
    phrases += [f"order number {n:07d}" for n in range(20)] + [
        "order number +1 555 010 0001"
    ]
    return make_document_rows(
        f"{generate_text(n, 4)} {phrase} {generate_text(n + 100, 4)}"
        for n, phrase in enumerate(phrases)
    )


def get_contextual_matches(pii_df) -> list[str]:
    rows = pii_df.select("text", "spans").collect()
    return sorted(
        text[start:end]
        for text, spans in rows
        for kind, start, end in spans
        if kind == CONTEXTUAL
    )


def test_seed_spans_match_reference_regexes_on_fuzzed_text():
    rng = random.Random(3)
    fragments = [
        *"@@..+-  ()aé😀\n",
        "1",
        "25",
        "256",
        "007",
        "b.c",
        "1.2.",
        "4111 1111 1111 1111",
        "+1 555",
        "0100",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 25)))
        assert list(seed_spans(text)) == find_reference_spans(text)


def test_each_bootstrap_round_finds_identifiers_using_previous_round_patterns(spark):
    docs_df = make_documents_df(spark, make_contact_pages())
    handles = sorted([f"handle{n}0" for n in range(6)] * 2)
    assert (
        get_contextual_matches(find_pii(docs_df, BootstrapOptions(rounds=1))) == handles
    )
    assert get_contextual_matches(find_pii(docs_df)) == [
        *handles,
        "unseen77",
        "unseen77",
    ]
    patterns = {row.pattern for row in trusted_patterns(docs_df).collect()}
    assert patterns == {"please ring _", "ring _", "chat name _", "name _"}


def test_duplicates_do_not_increase_pattern_support(spark):
    rows = make_document_rows(["write to a@example.com"] * 50 + ["write to room101"])
    assert get_contextual_matches(find_pii(make_documents_df(spark, rows))) == []


def test_redaction_uses_code_point_offsets_merges_overlaps_and_preserves_edge_case_rows(
    spark,
):
    expected_by_text = {
        "😀 a@example.com, 10.0.0.1 and 300.0.0.1": "😀 <EMAIL>, <IP> and 300.0.0.1",
        "é 4111111111111111@example.com!": "é <EMAIL>!",
        "9" * 200_000 + " x +1 (555) 010-0100": "9" * 200_000 + " x <PHONE>",
        "a." * 100_000 + "@ 1-" * 50_000: "a." * 100_000 + "@ 1-" * 50_000,
    }
    redacted_df = redact(
        find_pii(
            make_documents_df(
                spark, make_document_rows(expected_by_text) * 2 + EDGE_CASE_ROWS
            )
        )
    )
    assert to_multiset(redacted_df.select("doc_id", "text", "source")) == to_multiset(
        make_document_rows(expected_by_text.values()) * 2 + EDGE_CASE_ROWS
    )


def test_texts_are_scanned_once(spark, written_plans):
    find_pii(make_documents_df(spark, make_contact_pages()), BootstrapOptions(rounds=0))
    assert "".join(written_plans).count("ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark):
    assert redact(find_pii(make_documents_df(spark, []))).collect() == []


def test_sample_results_include_all_reference_spans(spark, data_dir):
    results_by_doc = {
        row.doc_id: row for row in queries.pii_spans(spark, data_dir).collect()
    }
    for doc_id, text, _ in read_sample_rows(data_dir):
        row, expected_spans = results_by_doc.pop(doc_id), ",".join(
            ":".join(map(str, span)) for span in find_reference_spans(text)
        )
        assert [row[f"n_{kind}"] for kind in SEED_KINDS] == [
            expected_spans.count(kind) for kind in SEED_KINDS
        ]
        assert row.base_sha256 == hashlib.sha256(
            expected_spans.encode()
        ).hexdigest() and row.spans.startswith(expected_spans)
    assert not results_by_doc
