import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from tablewake.functions.columns import create_local_df
from tablewake.llm import queries
from tablewake.llm.circles import PivotGroups
from tablewake.llm.components import connected_components
from tablewake.llm.jaccard import (
    JaccardOptions,
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from tablewake.llm.partenum import PartEnum
from tablewake.llm.runtime import Scratch
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    make_document_rows,
    generate_text,
    read_sample_rows,
    get_shingles,
)
from tests.support import to_multiset

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def all_links(rows) -> set[tuple]:
    shingle_sets = [
        (doc_id, shingles)
        for doc_id, text, _ in rows
        if doc_id is not None and (shingles := get_shingles(text))
    ]
    overlaps = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if a != b
    )
    return {
        (min(a, b), max(a, b))
        for a, b, overlap, total_size in overlaps
        if 100 * overlap >= 80 * (total_size - overlap)
    }


def brute_force(rows) -> list[tuple]:
    labels = {doc_id: doc_id for doc_id, _, _ in rows}
    links = all_links(rows)
    while unmerged_links := [(a, b) for a, b in links if labels[a] != labels[b]]:
        for a, b in unmerged_links:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [
        (doc_id, len(get_shingles(text)), labels[doc_id]) for doc_id, text, _ in rows
    ]


def families() -> list[tuple]:
    """Build rows covering both sides of the similarity threshold, a transitive chain, duplicates and a shared passage."""
    texts = [
        replace_random_words(generate_text(size, size), n, n % 5 * size // 100)
        for size in (60, 130, 260, 700)
        for n in range(12)
    ]
    chain_words = generate_text(1, 300).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 9)]
    texts += [
        f"{generate_text(2, 100)} {generate_text(100 + n, 8 + n)}" for n in range(40)
    ]
    texts += ["Two  Words", "two\twords\n", "two words more", "É", "é"]
    random.Random(0).shuffle(texts)
    return make_document_rows(texts)


def compute_signatures(scheme: PartEnum, sets: list[list[int]]) -> dict[int, set]:
    signatures_by_row = defaultdict(set)
    for signature, row in zip(
        *scheme.signatures(pa.array(sets, pa.list_(pa.int64()))), strict=True
    ):
        signatures_by_row[row].add(signature)
    return signatures_by_row


@pytest.mark.parametrize(
    "scheme", [PartEnum(), PartEnum(0.5, 4, 2), PartEnum(0.9, 1, 0), PartEnum(1.0)]
)
def test_sets_at_similarity_threshold_share_minimum_signature_count(scheme):
    rng, sets = random.Random(1), []
    for union_size in [*range(1, 600), *(rng.randrange(600, 5000) for _ in range(40))]:
        elements = [rng.getrandbits(64) - 2**63 for _ in range(union_size)]
        max_distance = max(
            n for n in range(union_size) if scheme.similar(union_size - n, union_size)
        )
        n_left_only = rng.choice([0, max_distance // 2, rng.randint(0, max_distance)])
        sets += [
            elements[: union_size - max_distance + n_left_only],
            elements[n_left_only:],
        ]
    signatures = compute_signatures(scheme, sets)
    min_shared = scheme.min_shared(np.array(list(map(len, sets))))
    assert all(
        len(signatures[row] & signatures[row ^ 1]) >= min_shared[row] >= 1
        for row in range(len(sets))
    )


def test_disjoint_sets_share_no_signatures():
    rng = random.Random(2)
    signatures = compute_signatures(
        PartEnum(),
        [[rng.getrandbits(63) for _ in range(size)] for size in range(50, 900)],
    ).values()
    assert len(set().union(*signatures)) == sum(map(len, signatures))


@pytest.mark.parametrize(
    "block_shingles, broadcast_up_to",
    [(JaccardOptions.block_shingles, 10**6), (1500, 0)],
)
def test_components_match_brute_force_across_block_sizes_and_broadcast_limits(
    spark, monkeypatch, block_shingles, broadcast_up_to
):
    monkeypatch.setattr("tablewake.llm.runtime.MAX_LOOKUP_ENTRIES", broadcast_up_to)
    rows = families() + EDGE_CASE_ROWS
    components_df = jaccard_components(
        make_documents_df(spark, rows), JaccardOptions(block_shingles=block_shingles)
    )
    assert to_multiset(components_df.select(*RESULT_COLUMNS)) == to_multiset(
        brute_force(rows)
    )


def test_large_groups_with_shared_passage_avoid_pairwise_comparison(spark, monkeypatch):
    row_counts = []
    original_compare = PivotGroups._compared

    def compare_spy(pivot_groups, blocks_df, every_link):
        row_counts.append(blocks_df.count())
        return original_compare(pivot_groups, blocks_df, every_link)

    monkeypatch.setattr(PivotGroups, "_compared", compare_spy)
    rows = make_document_rows(
        f"{generate_text(1, 150)} {generate_text(2 + n % 2, 50)} {generate_text(100 + n, 1)}"
        for n in range(600)
    )
    components_df = jaccard_components(
        make_documents_df(spark, rows), JaccardOptions(block_shingles=1500)
    )
    assert dict(components_df.groupBy("component_id").count().collect()) == {
        1: 300,
        2: 300,
    }
    assert len(rows) / 2 <= sum(row_counts) <= 2 * len(rows)


def test_finds_single_link_between_two_large_components(spark):
    """Find the only link between two chains of sets, from the last set of one to the first set of the other."""
    sets = [(n, n, list(range(10 * n, 10 * n + 90))) for n in range(40)]
    members = [
        (0, -1, n, n, 90, [x for x in shingles if not 150 <= x < 240], False)
        for n, _, shingles in sets
    ]
    members_schema = "circle long, pivot long, doc_id long, set_hash long, size long, extra array<long>, like_pivot boolean"
    sets = create_local_df(
        spark, sets, "doc_id long, set_hash long, shingles array<long>"
    )
    with Scratch(spark) as scratch:
        pivot_groups = PivotGroups(
            sets,
            create_local_df(spark, members, members_schema),
            PartEnum(),
            1000,
            scratch,
        )
        candidates_df = pivot_groups.candidates(lit(False)).withColumn(
            "component", expr("doc_id DIV 20")
        )
        assert to_multiset(pivot_groups.links_across_components(candidates_df)) in (
            to_multiset([(19, 20)]),
            to_multiset([(20, 19)]),
        )


def test_returns_all_links_between_distinct_texts(spark):
    rows = families()
    links_df, classes_df = jaccard_links(
        make_documents_df(spark, rows), JaccardOptions(block_shingles=3000)
    )
    class_by_doc = dict(classes_df.select("doc_id", "class_id").collect())
    expected = {
        tuple(sorted((class_by_doc[a], class_by_doc[b])))
        for a, b in all_links(rows)
        if class_by_doc[a] != class_by_doc[b]
    }
    assert to_multiset(links_df) == to_multiset(expected)


def test_dedup_keeps_one_document_per_component_with_inclusive_threshold(spark):
    words = generate_text(3, 104).split()
    full_text = " ".join(words)
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    rows = [
        (5, full_text, "a"),
        (5, full_text, "a"),
        (6, at_threshold, "a"),
        (7, below_threshold, "a"),
        (None, full_text, "a"),
    ]
    docs_df = make_documents_df(spark, [*rows, (8, None, None), (9, "", None)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        zip([5, 7, None, 8, 9])
    )


def test_empty_input_returns_no_components(spark):
    assert (
        jaccard_components(make_documents_df(spark, []))
        .select(*RESULT_COLUMNS)
        .collect()
        == []
    )


def test_path_and_star_graphs_each_form_one_component(spark):
    path_nodes = random.Random(5).sample(range(60), 60)
    links_df = create_local_df(
        spark,
        [*zip(path_nodes, path_nodes[1:]), *((900, n) for n in range(100, 400))],
        "a long, b long",
    )
    with Scratch(spark) as scratch:
        component_by_node = dict(connected_components(links_df, scratch).collect())
    assert component_by_node == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 900], 100
    )


def test_sample_documents_match_brute_force(spark, data_dir):
    assert to_multiset(
        queries.jaccard_join(spark, data_dir).select(*RESULT_COLUMNS)
    ) == to_multiset(brute_force(read_sample_rows(data_dir)))
