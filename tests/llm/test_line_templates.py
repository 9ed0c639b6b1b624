import math
import re
from collections import defaultdict

from tablewake.llm import queries
from tablewake.llm.line_templates import (
    WILDCARD,
    TemplateTree,
    drop_template_lines,
    recurring_templates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_document_rows,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import to_multiset


def brute_force(rows, tree=TemplateTree()) -> list[tuple]:
    def tokenize_and_mask(line: str) -> tuple:
        return tuple(
            WILDCARD if re.search("[0-9]", word) else word for word in split_words(line)
        )

    def get_support_keys(tokens: tuple) -> list[tuple]:
        return [
            (len(tokens), tokens[: tree.leading_tokens], *indexed_token)
            for indexed_token in enumerate(tokens)
        ]

    texts_by_tokens = defaultdict(set)
    support = defaultdict(int)
    template_by_tokens = {}
    texts_by_template = defaultdict(set)
    for _, text, _ in rows:
        for tokens in filter(None, map(tokenize_and_mask, (text or "").split("\n"))):
            texts_by_tokens[tokens].add(text)
    for tokens, texts in texts_by_tokens.items():
        for support_key in get_support_keys(tokens):
            support[support_key] += len(texts)
    for tokens, texts in texts_by_tokens.items():
        counts = [support[support_key] for support_key in get_support_keys(tokens)]
        support_cutoff = sorted(counts, reverse=True)[
            math.ceil(len(tokens) * tree.similarity_percent / 100) - 1
        ]
        if support_cutoff >= tree.min_documents:
            constant_mask = [
                count >= tree.min_documents and 2 * count > support_cutoff
                for count in counts
            ]
            template_by_tokens[tokens] = tuple(
                word if is_constant else WILDCARD
                for word, is_constant in zip(tokens, constant_mask)
            )
            texts_by_template[template_by_tokens[tokens]] |= texts

    def should_keep_line(line: str) -> bool:
        return (
            len(texts_by_template[template_by_tokens.get(tokenize_and_mask(line))])
            < tree.min_documents
        )

    return [
        (doc_id, text and "\n".join(filter(should_keep_line, text.split("\n"))))
        for doc_id, text, _ in rows
    ]


def page(n: int) -> str:
    return f"Posted by {generate_text(500 + n, 1)} on day {n} in the forum\n{generate_text(n, 30, 10)}\n\nShare\tthis  page "


def test_removes_template_lines_and_preserves_prose(spark):
    docs_df = make_documents_df(spark, make_document_rows(map(page, range(10))))
    cleaned_df = (
        drop_template_lines(docs_df)
        .orderBy("doc_id")
        .select("clean_text", "removed_lines", "line")
    )
    assert cleaned_df.collect() == [
        (f"{generate_text(n, 30, 10)}\n", [0, 5], "other") for n in range(10)
    ]
    expected_templates = [
        ("Posted by <*> on day <*> in the forum", 10),
        ("Share this page", 10),
    ]
    assert to_multiset(recurring_templates(docs_df)) == to_multiset(expected_templates)


def test_duplicate_texts_and_repeated_lines_count_as_one_document(spark):
    rows = (
        make_document_rows(
            [*map(page, range(9)), *[page(0)] * 20, "again and again\n" * 30]
        )
        + EDGE_CASE_ROWS
    )
    cleaned_df = drop_template_lines(make_documents_df(spark, rows))
    assert to_multiset(
        cleaned_df.select("doc_id", "clean_text", "source")
    ) == to_multiset(rows)


def test_leaf_with_multiple_templates_matches_brute_force(spark):
    lines = [
        f"job {status} after {n} tries on {generate_text(n % 13, 1)} {generate_text(n % 2, 1)}"
        for n in range(60)
        for status in "ab"
    ]
    lines += [f"job a {generate_text(n, 6)}" for n in range(15)] + [
        f"{generate_text(77, 3000)} {n}" for n in range(10)
    ]
    rows = (
        make_document_rows(
            f"{generate_text(n, 12)}\n{line}" for n, line in enumerate(lines)
        )
        + EDGE_CASE_ROWS
    )
    assert to_multiset(
        drop_template_lines(make_documents_df(spark, rows)).select(
            "doc_id", "clean_text"
        )
    ) == to_multiset(brute_force(rows))


def test_empty_input_returns_no_rows(spark):
    assert drop_template_lines(make_documents_df(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, data_dir):
    assert to_multiset(
        queries.line_dedup(spark, data_dir).select("doc_id", "text")
    ) == to_multiset(brute_force(read_sample_rows(data_dir)))
