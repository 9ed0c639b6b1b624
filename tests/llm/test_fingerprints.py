import re

import pytest
from pyspark.sql import functions as F

from tablewake.functions.columns import create_local_df
from tablewake.llm.fingerprints import (
    SKETCH_SIZE,
    estimate_containment,
    estimate_cardinality,
    merge_sketches,
    estimate_jaccard,
    with_sketch,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    generate_text,
    get_shingles,
)
from tests.support import physical_plan


def estimate_metrics(spark, pairs) -> list[tuple]:
    df = with_sketch(
        with_sketch(create_local_df(spark, pairs, "a string, b string"), "a", "a"),
        "b",
        "b",
    )
    return df.select(
        estimate_jaccard(df.a, df.b),
        estimate_containment(df.a, df.b),
        estimate_cardinality(df.a),
    ).collect()


def compute_exact_metrics(left: str, right: str) -> tuple:
    a, b = get_shingles(left), get_shingles(right)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a)


def test_estimates_are_exact_when_sets_fit_in_sketch(spark):
    pairs = [
        (generate_text(n, 90), replace_random_words(generate_text(n, 90), n, n))
        for n in range(12)
    ] + [("A b", "a  B"), ("a", None)]
    assert estimate_metrics(spark, pairs) == [
        pytest.approx(compute_exact_metrics(*pair)) for pair in pairs
    ]
    assert estimate_metrics(spark, [(None, " "), ("", "a")]) == [(1, 1, 0), (0, 1, 0)]


def test_estimates_of_long_texts_are_within_four_standard_errors(spark):
    pairs = [
        (
            generate_text(n, 3000),
            f"{replace_random_words(generate_text(n, 3000), n, 40 * n)} {generate_text(n + 99, 100 * n)}",
        )
        for n in range(20)
    ]
    for pair, (jaccard, containment, cardinality) in zip(
        pairs, estimate_metrics(spark, pairs), strict=True
    ):
        assert (jaccard, containment) == pytest.approx(
            compute_exact_metrics(*pair)[:2], abs=2 / SKETCH_SIZE**0.5
        )
        assert cardinality == pytest.approx(
            compute_exact_metrics(*pair)[2], rel=4 / SKETCH_SIZE**0.5
        )


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = generate_text(1, 2004).split()
    chunks = [
        (None, " ".join(words[start : start + 104])) for start in range(0, 2000, 100)
    ] * 2
    chunks = create_local_df(
        spark,
        [*chunks, ("whole", " ".join(words)), ("none", None)],
        "key string, text string",
    )
    merged = dict(merge_sketches(with_sketch(chunks.repartition(3)), ["key"]).collect())
    assert (
        len(merged[None]) == SKETCH_SIZE
        and merged[None] == merged["whole"]
        and merged["none"] == []
    )


def test_with_sketch_preserves_edge_case_rows_without_shuffle(spark):
    sketched_rows = (
        with_sketch(make_documents_df(spark, EDGE_CASE_ROWS))
        .select("text", F.size("sketch"), "key")
        .collect()
    )
    assert len(sketched_rows) == len(EDGE_CASE_ROWS)
    assert all(
        (size, key) == (min(len(get_shingles(text)), SKETCH_SIZE), "other")
        for text, size, key in sketched_rows
    )
    assert with_sketch(make_documents_df(spark, [])).collect() == []
    assert "Exchange" not in physical_plan(
        with_sketch(spark.range(9).selectExpr("string(id) AS text"))
    )


@pytest.mark.parametrize("k", [1000, 1001])
def test_merge_limits_skewed_group_before_final_shuffle(spark, k):
    sketches_df = spark.range(300).selectExpr(
        "if(id < 299, 'hot', 'cold') source", "sequence(id * 50, id * 50 + 99) sketch"
    )
    merged_df = merge_sketches(sketches_df, ["source"], k=k)
    before_last_shuffle = physical_plan(merged_df).partition("Exchange")[2]
    assert re.search(
        rf"WindowGroupLimit .* {k}, Partial|Filter \(rank#\d+ <= {k}\)",
        before_last_shuffle,
    )
    assert dict(merged_df.collect()) == {
        "hot": list(range(k)),
        "cold": list(range(14_950, 15_050)),
    }
