"""Data quality checks for keys before mirroring, and for landed batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from tablewake.functions.columns import (
    BATCH_ORDER,
    DELETE,
    INSERT,
    MARKER,
    SEQ,
    UPDATE,
    UPSERT,
    quote_identifiers,
    any_null,
    column,
    hash_row,
    require_columns,
    struct_of,
    create_local_df,
)
from tablewake.operators.apply import latest_per_key
from tablewake.operators.conform import first_reject_reason, is_valid
from tablewake.session import prepare_lookup, repartition_if_needed

MARKER_COUNTS = {
    "n_inserts": INSERT,
    "n_updates": UPDATE,
    "n_deletes": DELETE,
    "n_upserts": UPSERT,
}
# One counterexample is enough to reject a candidate key. Collecting more only reduces the number of passes.
_EXAMPLES_PER_CANDIDATE = 64


def validate_keys(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return key values flagged as ``null_key`` or ``duplicate``, with ``n_rows``. Empty if the key is valid."""
    require_columns(df, keys, "key")
    key_counts_df = df.groupBy(*quote_identifiers(keys)).agg(
        count("*").alias("n_rows"),
        *(value.alias(name) for name, value in aggregates.items()),
    )
    problem = first_reject_reason(null_key=any_null(keys), duplicate=col("n_rows") > 1)
    report_df = key_counts_df.select(
        *quote_identifiers(keys),
        problem.alias("problem"),
        "n_rows",
        *quote_identifiers(aggregates),
    )
    return report_df.filter("problem IS NOT NULL")


def summarize_landing_batches(
    changes_df: DataFrame,
    keys: Sequence[str],
    timestamp_cols: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Summarize each batch: valid rows by marker, invalid rows, distinct keys and latest valid timestamps."""
    is_valid_row = col("__valid__")
    return (
        changes_df.withColumn("__valid__", is_valid(keys))
        .groupBy(SEQ)
        .agg(
            count("*").alias("n_rows"),
            *(
                expr(f"count_if(__valid__ AND {MARKER} = {code}) AS {name}")
                for name, code in MARKER_COUNTS.items()
            ),
            count_if(~is_valid_row).alias("n_invalid"),
            (
                count_distinct(when(is_valid_row, struct_of(keys)))
                if keys
                else lit(None).cast("bigint")
            ).alias("n_keys"),
            *(
                F.max(when(is_valid_row, column(name))).alias(f"max_{name}")
                for name in timestamp_cols
            ),
            *(value.alias(name) for name, value in aggregates.items()),
        )
    )


def find_orphans(
    child_df: DataFrame,
    parent_changes_df: DataFrame,
    parent_keys: Sequence[str],
    on: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return foreign key values in the ``on`` columns that have no match in the mirrored parent table.

    ``on`` is all or part of the parent key. ``reason`` is ``deleted`` for deleted parents, or ``never_landed``
    for those that never arrived. Both sides are aggregated to one row per join key before the join.
    """
    join_keys = quote_identifiers(on)
    markers_df = parent_changes_df.select(
        *quote_identifiers(parent_keys), *BATCH_ORDER, MARKER
    )
    parent_df = (
        latest_per_key(markers_df, parent_keys)
        .groupBy(*join_keys)
        .agg(expr(f"every({MARKER} = {DELETE}) AS __gone__"))
    )
    references = child_df.filter(~any_null(on)).groupBy(*join_keys)
    references = references.agg(
        count("*").alias("n_rows"),
        *(value.alias(name) for name, value in aggregates.items()),
    )
    orphans_df = references.join(parent_df, list(on), "left").filter(
        "__gone__ IS NOT FALSE"
    )
    reason = expr("IF(__gone__, 'deleted', 'never_landed') AS reason")
    return orphans_df.select(
        *join_keys, reason, "n_rows", *quote_identifiers(aggregates)
    )


def find_key_collisions(
    df: DataFrame, candidates: Sequence[Sequence[str]]
) -> DataFrame:
    """Return example pairs of distinct rows that share a ``candidate`` key, as row hashes ``low`` and ``high``.

    All candidates are tested on the whole table in one pass, shuffling only their columns and a row hash.
    """
    candidate_cols = quote_identifiers(
        name
        for name in df.columns
        if any(name in candidate for candidate in candidates)
    )

    def build_candidate_struct(index: int, candidate: Sequence[str]) -> str:
        fields = (
            f"IF({name in quote_identifiers(candidate)}, {name}, NULL) AS value_{n}"
            for n, name in enumerate(candidate_cols)
        )
        return f"struct({index} AS candidate, {', '.join(fields)})"

    projections = ", ".join(
        build_candidate_struct(index, candidate)
        for index, candidate in enumerate(candidates)
    )
    hashed_df = repartition_if_needed(
        df.select(*candidate_cols, hash_row(df.schema).alias("__hash__"))
    )
    exploded_df = hashed_df.select(expr(f"inline(array({projections}))"), "__hash__")
    hash_bounds_df = exploded_df.groupBy(*exploded_df.columns[:-1]).agg(
        expr("min(__hash__) AS low"), expr("max(__hash__) AS high")
    )
    collision_groups = hash_bounds_df.filter("low != high").groupBy(
        "candidate", pmod("low", lit(_EXAMPLES_PER_CANDIDATE))
    )
    return collision_groups.agg(expr("min(struct(low, high)) AS pair")).select(
        "candidate", "pair.*"
    )


def _find_counterexamples(
    df: DataFrame, candidates: Sequence[frozenset[int]]
) -> tuple[set, set]:
    """Return the non-unique candidates and the sets of columns in which their colliding rows differ, by index."""
    col_names = df.columns
    pairs = find_key_collisions(
        df, [[col_names[n] for n in candidate] for candidate in candidates]
    ).collect()
    hash_pairs_df = create_local_df(
        df.sparkSession, {pair[1:] for pair in pairs}, "low bigint, high bigint"
    )
    hash_pairs_df = prepare_lookup(
        hash_pairs_df.withColumn("hash", explode(array("low", "high")))
    )
    examples_df = df.select(
        hash_row(df.schema).alias("hash"), struct_of(col_names).alias("whole")
    ).join(hash_pairs_df, "hash")
    row_pairs_df = examples_df.groupBy("low", "high").agg(
        F.min("whole").alias("one"), F.max("whole").alias("other")
    )
    diff_flags = row_pairs_df.selectExpr(
        *(f"NOT (one.{name} <=> other.{name})" for name in quote_identifiers(col_names))
    ).collect()
    rejected = {candidates[pair.candidate] for pair in pairs}
    return rejected, {
        frozenset(n for n, differs in enumerate(flags) if differs)
        for flags in diff_flags
    }


def _extend_hitting_sets(
    candidates: set[frozenset[int]], difference_set: frozenset[int]
) -> set[frozenset[int]]:
    """Return the minimal sets that contain a candidate and at least one column of ``difference_set``."""
    extended = {
        existing if existing & difference_set else existing | {n}
        for existing in candidates
        for n in difference_set
    }
    return {
        candidate
        for candidate in extended
        if not any(other < candidate for other in extended)
    }


def find_candidate_keys(df: DataFrame) -> DataFrame:
    """Find all minimal column sets that uniquely identify the table's distinct rows, without sampling.

    Returns ``key_columns`` and ``n_null_rows``, the number of distinct rows a mirror would reject for a null key.

    A key must intersect every difference set (the columns in which two rows differ). The search tests the
    minimal hitting sets of the known difference sets, adds new difference sets from failed candidates, and
    stops when none fail. This takes a few passes with a few candidates each, instead of testing every subset.
    """
    col_names = df.columns
    candidates = {frozenset([n]) for n in range(len(col_names))}
    verified = set()
    while untested := sorted(candidates - verified, key=sorted):
        rejected, difference_sets = _find_counterexamples(df, untested)
        verified |= set(untested) - rejected
        for difference_set in sorted(difference_sets, key=len):
            candidates = _extend_hitting_sets(candidates, difference_set)

    keys = [[col_names[n] for n in sorted(candidate)] for candidate in candidates]
    key_stats = [
        struct(
            lit(key).alias("key_columns"), count_if(any_null(key)).alias("n_null_rows")
        )
        for key in keys
    ]
    null_rows_df = df.filter(any_null(col_names)).distinct()
    return null_rows_df.agg(array(*key_stats).alias("keys")).select(inline("keys"))
