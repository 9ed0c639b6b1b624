"""Quality rules: per-document text statistics, and removal of lines repeated across a host's documents.

Uses only built-in Spark SQL functions. Counting shuffles only line hashes; the text is shuffled only if the caller
uses it downstream.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    inline_outer,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tablewake.functions.columns import column
from tablewake.llm.documents import (
    ROW_KEY,
    SPACE,
    WORD,
    join_annotations,
    let,
    explode_lines,
    sanitize_text,
    remove_lines,
    split_words,
)
from tablewake.llm.runtime import Scratch, materialize_lookup

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    host: str = "source"
    min_words: int = 50
    max_repeat_percent: int = 50
    # A line is removed from a host's documents if its document frequency there exceeds both of these thresholds.
    max_line_documents: int = 3
    max_line_percent: float = 0.5
    # A document is flagged as depleted if more than this percentage of the characters in its lines is removed.
    max_removed_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules on every row and add these columns:

    - ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``, the lines that contain a
      word and duplicate an earlier line; and ``n_repeat_words``, the words covered by repeated 3-grams;
    - ``base_failed``: the text is too short or too repetitive;
    - ``removed_lines``, the line numbers of its frequent lines, and ``clean_text``, the text without them;
    - ``depleted``: too much text was removed; and ``kept``: neither ``base_failed`` nor ``depleted``.

    Line comparison ignores case, spacing and numeric values. Identical texts, including duplicate rows, count as
    one document, so mirrored text is not mistaken for boilerplate. A value exactly at a threshold passes. Null hosts
    are grouped as one host, and ids may be null or duplicated. A null text is treated as empty, fails, and stays
    null. Cost is O(n log n) in text length. Existing columns with these names are overwritten, and empty input
    produces empty output.
    """
    host = column(rules.host).cast("string").alias("host")
    annotated = join_annotations(
        _with_statistics(docs), _find_frequent_lines(docs, host, rules), host
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    annotated = annotated.withColumns(
        {
            "removed_lines": coalesce("removed_lines", array().cast("array<int>")),
            "depleted": coalesce("depleted", lit(False)),
            "clean_text": remove_lines(col("text"), col("removed_lines")),
            "base_failed": (col("n_words") < rules.min_words) | too_repetitive,
        }
    )
    return annotated.withColumn("kept", ~col("base_failed") & ~col("depleted"))


def _normalise_line(line: Column) -> Column:
    collapsed = trim(regexp_replace(line, rf"{SPACE}{{2,}}|[\x09-\x0D]", " "))
    return regexp_replace(lower(collapsed), "[0-9]+", "0")


def _find_frequent_lines(
    docs: DataFrame, host: Column, rules: QualityRules
) -> DataFrame:
    """Return ``removed_lines`` and ``depleted`` for each text that contains a frequent line."""
    with Scratch(docs.sparkSession) as scratch:
        line_columns = {
            "line_hash": xxhash64(_normalise_line(col("line"))),
            "chars": length("line"),
        }
        lines = scratch.keep(
            explode_lines(docs, host).withColumns(line_columns).drop("line")
        )

        n_documents = count_distinct("text_hash")
        hosts = lines.groupBy(struct("host").alias("key")).agg(
            n_documents.alias("n_host")
        )
        counts = (
            lines.groupBy("host", "line_hash")
            .agg(n_documents.alias("n"))
            .withColumn("key", struct("host"))
        )
        frequent = counts.filter(col("n") > rules.max_line_documents).join(
            scratch.keep(hosts), "key"
        )
        frequent = frequent.filter(
            100 * col("n") > rules.max_line_percent * col("n_host")
        )
        frequent = scratch.keep(
            frequent.select("key", "line_hash", lit(True).alias("frequent"))
        )

        flagged = lines.withColumn("key", struct("host")).join(
            frequent, ["key", "line_hash"], "left"
        )
        removed_chars = F.sum(when(col("frequent"), col("chars")))
        annotations = flagged.groupBy(*ROW_KEY).agg(
            sort_array(collect_set(when(col("frequent"), col("line_no")))).alias(
                "removed_lines"
            ),
            (100 * removed_chars > rules.max_removed_percent * F.sum("chars")).alias(
                "depleted"
            ),
        )
        return materialize_lookup(annotations.filter(size("removed_lines") > 0))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting by hash so that duplicates are adjacent."""
    n_ngrams = size(tokens) - _WINDOW_WORDS + 1

    def hash_ngram(start: Column) -> Column:
        ngram_hash = xxhash64(
            *(tokens[start + shift] for shift in range(_WINDOW_WORDS))
        )
        return struct(ngram_hash.alias("content"), start.alias("start"))

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def matches_neighbour(ngram: Column, i: Column) -> Column:
            return ngram["content"].isin(
                get(sorted_ngrams, i - 1)["content"],
                get(sorted_ngrams, i + 1)["content"],
            )

        return sort_array(F.filter(sorted_ngrams, matches_neighbour)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    sorted_ngrams = sort_array(transform(sequence(lit(0), n_ngrams - 1), hash_ngram))
    return when(
        n_ngrams > 1, let(let(sorted_ngrams, find_repeat_starts), count_covered_words)
    ).otherwise(0)


def _with_statistics(docs: DataFrame) -> DataFrame:
    text = sanitize_text()

    def compute_stats(tokens: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
        values = (
            size(tokens),
            length(array_join(tokens, "")),
            regexp_count(text, lit(_SYMBOL)),
            let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
            _count_repeated_words(tokens),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(STATISTICS, values, strict=True)
            )
        )

    # A generator is evaluated once per row, whereas a projection would be inlined into every filter on its columns.
    return docs.drop(*STATISTICS).select(
        "*", inline_outer(transform(array(split_words(text)), compute_stats))
    )
