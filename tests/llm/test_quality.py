import re
from collections import Counter, defaultdict

from tablewake.llm import queries
from tablewake.llm.quality import STATISTICS, QualityRules, apply_quality_rules
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_document_rows,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import to_multiset, physical_plan

RESULT_COLUMNS = ("doc_id", *STATISTICS, "base_failed", "kept", "removed_lines")


def compute_expected_statistics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def brute_force(rows, rules=QualityRules()) -> list[tuple]:
    def normalize_lines(text: str) -> list[tuple]:
        numbered_lines = [
            (line_number, line)
            for line_number, line in enumerate(text.split("\n"))
            if split_words(line)
        ]
        return [
            (n, len(line), re.sub("[0-9]+", "0", " ".join(split_words(line)).lower()))
            for n, line in numbered_lines
        ]

    rows, distinct_texts, results = (
        [(doc_id, text or "", host) for doc_id, text, host in rows],
        defaultdict(set),
        [],
    )
    for _, text, host in rows:
        for _, _, line in normalize_lines(text):
            distinct_texts[host].add(text)
            distinct_texts[host, line].add(text)
    for doc_id, text, host in rows:
        max_frequency = max(
            rules.max_line_documents,
            rules.max_line_percent * len(distinct_texts[host]) / 100,
        )
        removed_lines = {
            line_number: size
            for line_number, size, line in normalize_lines(text)
            if len(distinct_texts[host, line]) > max_frequency
        }
        exceeds_removal_limit = 100 * sum(
            removed_lines.values()
        ) > rules.max_removed_percent * sum(
            size for _, size, _ in normalize_lines(text)
        )
        stats = compute_expected_statistics(text)
        base_failed = stats[0] < 50 or 100 * stats[-1] > 50 * stats[0]
        results.append(
            (
                doc_id,
                *stats,
                base_failed,
                not base_failed and not exceeds_removal_limit,
                sorted(removed_lines),
            )
        )
    return results


def test_edge_case_rows_and_boundary_values_match_brute_force(spark):
    texts = [
        f"Page {n} of  THE\tsite \n{generate_text(n, 60, 9)}\n\nall rights reserved"
        for n in range(8)
    ]
    texts += [
        f"{generate_text(50, 80)}\n{generate_text(n, 20 * n)}" for n in range(1, 8)
    ]
    texts += [
        "a a a a # <b>\nb\n \n \nb\nb ",
        generate_text(60, 49),
        generate_text(61, 50),
        f"{generate_text(62, 15)} {generate_text(62, 45)}",
    ]
    rows = (
        make_document_rows(texts)
        + make_document_rows(texts[:4], None, 100)
        + make_document_rows(texts[:3], "c", 200)
        + EDGE_CASE_ROWS
    )
    assert to_multiset(
        apply_quality_rules(make_documents_df(spark, rows)).select(*RESULT_COLUMNS)
    ) == to_multiset(brute_force(rows))


def test_removes_frequent_lines_counting_duplicate_documents_once(spark):
    rows = make_document_rows(
        [f"menu\n{generate_text(n, 60)}\nMenu " for n in range(4)]
        + [generate_text(9, 60, 10)] * 9
        + [None]
    )
    cleaned_df = (
        apply_quality_rules(make_documents_df(spark, rows))
        .orderBy("doc_id")
        .select("clean_text", "kept", "host")
    )
    expected = [generate_text(n, 60) for n in range(4)] + [generate_text(9, 60, 10)] * 9
    assert cleaned_df.collect() == [
        *((text, True, "other") for text in expected),
        (None, False, "other"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).collect() == []


def test_sample_documents_match_brute_force_without_python_workers(spark, data_dir):
    result_df = queries.quality_rules(spark, data_dir)
    assert not re.search("Python|Pandas|Arrow", physical_plan(result_df))
    assert to_multiset(result_df.select(*RESULT_COLUMNS)) == to_multiset(
        brute_force(read_sample_rows(data_dir))
    )
