"""Remove long duplicate substrings using a suffix order built by prefix-free parsing.

Equal windows share their first complete phrase, so the order is built per phrase and never fully materialized.

1. Texts are parsed, and the parse is shuffled as hashes of each phrase and of the *context* that its windows cover.
2. A phrase that occurs once cannot start a duplicate. A repeated phrase that always has the same context is a tie in
   the parse, and all its windows are duplicates. This resolves unique text and the interior of every duplicated
   region without shuffling their bytes.
3. Where the parse *branches* (a phrase has differing contexts), the bytes are fetched, and the suffix arrays of the
   dictionary and the parse are combined to sort the windows. Windows equal to a neighbour are duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from tablewake.llm.arrays import (
    flatten_bytes,
    in_duplicate_run,
    run_indices,
    positions_in_run,
    run_starts,
)
from tablewake.llm.documents import ROW_KEY, join_annotations, let, row_key
from tablewake.llm.prefix_free import Parser
from tablewake.llm.runtime import (
    Scratch,
    map_partitions,
    materialize_lookup,
    get_partition_id,
    split_text_batches,
)

REPEAT_BYTES = 200
_WINDOW_RUN_SCHEMA = "row_id long, text_hash long, start long, n_windows long"
_STEP_SCHEMA = f"{_WINDOW_RUN_SCHEMA}, lead long, phrase long, context long, lane long, tied boolean, branches boolean"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = REPEAT_BYTES, block_steps: int = 4000
) -> DataFrame:
    """Find every byte covered by a ``length``-byte substring that also occurs elsewhere in the corpus.

    Adds ``removed``, the maximal spans of such bytes as ``start`` and exclusive ``end`` offsets in the UTF-8 text,
    and ``kept``, the remaining bytes. ``kept`` is binary because a span may end inside a multi-byte character.

    All occurrences are removed, including overlapping ones and those within one text, so duplicate rows lose all
    their text. Matches never cross texts. A text shorter than ``length`` is unchanged, a null text is treated as
    empty, and no rows are dropped. Ids may be null or duplicated, existing columns with these names are overwritten,
    and empty input produces empty output. ``block_steps`` limits how many occurrences are sorted together; it does
    not affect the result.
    """
    parser = Parser(length)
    content = coalesce("text", lit("")).cast("binary")
    texts = docs.select(*row_key(), content.alias("text")).filter(
        F.length("text") >= length
    )
    with Scratch(docs.sparkSession) as scratch:
        steps = scratch.keep(_find_repeated_phrase_steps(texts, parser))
        runs = _find_repeats_by_sorting(
            texts, steps.filter("branches"), parser, block_steps, scratch
        )
        runs = runs.union(steps.filter("tied").select(*runs.columns))
        annotations = materialize_lookup(_merge_overlapping_spans(runs, length))

    def remove_spans(spans):
        starts = array_prepend(spans["end"], lit(0).cast("long"))
        ends = array_append(spans["start"], F.length(content).cast("long"))
        segments = let(
            content,
            lambda data: zip_with(
                starts, ends, lambda a, b: substring(data, a + 1, b - a)
            ),
        )
        return array_join(segments.cast("array<string>"), "").cast("binary")

    removed = coalesce("removed", array().cast(annotations.schema["removed"].dataType))
    return join_annotations(docs, annotations).withColumns(
        {"removed": removed, "kept": remove_spans(removed)}
    )


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    substrings = map(
        data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    return np.fromiter(map(xxh3_64_intdigest, substrings), np.uint64, len(starts)).view(
        np.int64
    )


def _parse_slice(batch: pa.RecordBatch, parser: Parser) -> pa.RecordBatch:
    """Parse a batch into steps, flagging the ties and branches that can be detected locally.

    ``lane`` salts the shuffle key to avoid skew from hot phrases: only a phrase's first step goes to lane 0, where
    it is compared across batches. Steps that repeat an earlier context are already resolved, so their context is
    null and consecutive ones are merged into one row.
    """
    data, offsets = flatten_bytes(batch["text"])
    steps = parser.parse(data, offsets)
    phrase_hash = _hash_byte_ranges(data, steps.phrase_start, steps.phrase_end)
    context_hash = _hash_byte_ranges(
        data,
        steps.first_window,
        steps.first_window + steps.n_windows - 1 + parser.length,
    )

    order = np.lexsort((context_hash, phrase_hash))
    is_new_phrase = run_starts(phrase_hash[order])
    is_new_context = run_starts(phrase_hash[order], context_hash[order])
    is_first, is_resolved, is_tied, is_branching = np.zeros((4, len(order)), bool)
    is_first[order], is_resolved[order], is_tied[order] = (
        is_new_phrase,
        ~is_new_context,
        in_duplicate_run(is_new_context),
    )
    is_branching[order[is_new_context]] = in_duplicate_run(
        is_new_phrase[is_new_context]
    )

    output_indices = np.flatnonzero(~is_resolved | run_starts(steps.text, is_resolved))
    return pa.record_batch(
        {name: batch[name].take(steps.text[output_indices]) for name in ROW_KEY}
        | {
            "start": (steps.first_window - offsets[steps.text])[output_indices],
            "n_windows": np.add.reduceat(steps.n_windows, output_indices),
            "lead": (steps.phrase_start - steps.first_window)[output_indices],
            "phrase": phrase_hash[output_indices],
            "context": pa.array(
                context_hash[output_indices], mask=is_resolved[output_indices]
            ),
            "lane": np.where(is_first[output_indices], 0, get_partition_id() + 1),
            "tied": is_tied[output_indices],
            "branches": is_branching[output_indices],
        }
    )


def _find_repeated_phrase_steps(texts: DataFrame, parser: Parser) -> DataFrame:
    """Return the steps of repeated phrases: ``tied`` if all their windows repeat, ``branches`` if they need sorting."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_parse_slice(batch, parser) for batch in split_text_batches(batches))

    by_phrase = Window.partitionBy("phrase", "lane")
    contexts_differ = F.max("branches").over(by_phrase) | (
        F.min("context").over(by_phrase) != F.max("context").over(by_phrase)
    )
    flags = {
        "tied": col("tied") | (count("*").over(by_phrase) > 1) & ~contexts_differ,
        "branches": col("context").isNotNull() & contexts_differ,
    }
    return (
        map_partitions(texts, parse, _STEP_SCHEMA)
        .withColumns(flags)
        .filter("tied OR branches")
        .drop("context", "lane")
    )


def _find_repeats_by_sorting(
    texts: DataFrame,
    steps: DataFrame,
    parser: Parser,
    block_steps: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the runs of repeated windows among the steps of branching phrases."""
    skewed_phrases = steps.groupBy("phrase").count().filter(col("count") > block_steps)
    steps = steps.join(scratch.keep(skewed_phrases), "phrase", "left")
    step = struct(
        "start",
        "n_windows",
        "lead",
        "phrase",
        col("count").isNotNull().alias("crowded"),
    )
    doc_steps = scratch.keep(
        steps.groupBy(*ROW_KEY).agg(collect_list(step).alias("steps"))
    )
    n_blocks = (doc_steps.agg(F.sum(size("steps"))).first()[0] or 0) // block_steps + 1

    joined = (
        texts.join(doc_steps, list(ROW_KEY))
        .dropDuplicates(ROW_KEY)
        .select(*ROW_KEY, "text", inline("steps"))
    )
    context = substring("text", col("start") + 1, col("n_windows") - 1 + parser.length)
    contexts = scratch.keep(joined.withColumn("text", context))

    def find_repeats(block: pa.Table) -> pa.Table:
        return _find_repeats_in_block(block, parser)

    block_id = pmod("phrase", lit(n_blocks))
    blocks = (
        contexts.filter("NOT crowded")
        .withColumn("block", block_id)
        .drop("phrase", "crowded")
    )
    runs = blocks.groupBy("block").applyInArrow(find_repeats, _WINDOW_RUN_SCHEMA)
    return scratch.keep(runs).union(
        _find_repeats_in_skewed_phrases(
            contexts.filter("crowded"), parser.length, scratch
        )
    )


def _find_repeats_in_block(block: pa.Table, parser: Parser) -> pa.Table:
    data, offsets = flatten_bytes(block["text"].combine_chunks())
    n_windows = block["n_windows"].to_numpy()
    order, equals_next = parser.suffix_order(
        data, offsets[:-1], n_windows, offsets[:-1] + block["lead"].to_numpy()
    )
    is_repeat = np.zeros(len(order), bool)
    is_repeat[order[:-1][equals_next]] = is_repeat[order[1:][equals_next]] = True

    step = run_indices(n_windows)
    starts = np.flatnonzero(run_starts(step, is_repeat))
    lengths = np.diff(starts, append=len(order))[is_repeat[starts]]
    starts = starts[is_repeat[starts]]
    runs = {
        "start": block["start"].to_numpy()[step[starts]]
        + positions_in_run(n_windows)[starts],
        "n_windows": lengths,
    }
    return pa.table({name: block[name].take(step[starts]) for name in ROW_KEY} | runs)


def _find_repeats_in_skewed_phrases(
    contexts: DataFrame, length: int, scratch: Scratch
) -> DataFrame:
    """Find repeats in phrases with too many steps for one task by exploding them into windows and counting those."""
    windows = contexts.withColumn(
        "skipped", explode(sequence(lit(0), col("n_windows") - 1))
    ).select(
        *ROW_KEY,
        "phrase",
        (col("start") + col("skipped")).alias("start"),
        xxhash64(substring("text", col("skipped") + 1, length)).alias("window"),
    )
    repeated = scratch.keep(
        windows.groupBy("phrase", "window").count().filter("count > 1")
    )
    return windows.join(repeated, ["phrase", "window"], "left_semi").select(
        *ROW_KEY, "start", lit(1)
    )


def _merge_overlapping_spans(runs: DataFrame, length: int) -> DataFrame:
    """Merge the overlapping or adjacent byte ranges covered by runs of windows."""
    by_doc = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    ranges = runs.withColumn("end", col("start") + col("n_windows") - 1 + length)
    max_previous_end = F.max("end").over(
        by_doc.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn("opens", col("start") > max_previous_end)
    with_span_id = flagged.withColumn("span", count_if("opens").over(by_doc))
    spans = with_span_id.groupBy(*ROW_KEY, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy(*ROW_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed")
    )
