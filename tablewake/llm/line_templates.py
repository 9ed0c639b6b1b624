"""Line deduplication using a fixed-depth log template tree, based on Drain (He et al., 2017).

Tokens that contain a digit are masked. Each line is then routed to a leaf by its token count and leading tokens.
Within the leaf, positions where the line has a rare token are variable fields, and masking them gives its
template. Drain finds these positions by processing lines sequentially. This implementation counts the tokens at
each position of a leaf instead, so the result is order-independent and no task has to load a whole leaf.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    get,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tablewake.llm.documents import (
    ROW_KEY,
    join_annotations,
    let,
    explode_lines,
    remove_lines,
    split_words,
)
from tablewake.llm.runtime import Scratch, settle, materialize_lookup

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateTree:
    # Number of tree levels below the token count level.
    leading_tokens: int = 2
    # Minimum percentage of a line's tokens left unchanged in its template, most frequent first.
    similarity_percent: int = 60
    # Minimum number of documents that must contain a template for it to count as recurring.
    min_documents: int = 10


def drop_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Add ``removed_lines`` (line numbers matching a recurring template) and ``clean_text`` (the remaining text).

    All rows are preserved. Lines without words are never removed, and a null text stays null. Identical texts,
    including duplicate rows, count as one document, and a line repeated within a text counts once. Tokens of equal
    frequency are treated the same. Lines are never truncated. Ids may be null or duplicated, existing output
    columns are overwritten, and empty input gives empty output.
    """
    with Scratch(docs.sparkSession) as scratch:
        lines, _ = _parse_lines(docs, tree, scratch)
        recurring_lines = lines.join(
            scratch.lookup(_filter_recurring_templates(lines, tree)),
            "template_id",
            "left_semi",
        )
        line_numbers = sort_array(collect_set("line_no")).alias("removed_lines")
        annotations = materialize_lookup(
            recurring_lines.groupBy(*ROW_KEY).agg(line_numbers)
        )
    removed_lines = coalesce("removed_lines", array().cast("array<int>"))
    output_cols = {
        "removed_lines": removed_lines,
        "clean_text": remove_lines(col("text"), removed_lines),
    }
    return join_annotations(docs, annotations).withColumns(output_cols)


def recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each ``template`` that ``drop_template_lines`` removes, with its document count ``n_documents``."""
    with Scratch(docs.sparkSession) as scratch:
        lines, templates = _parse_lines(docs, tree, scratch)
        template_counts = _filter_recurring_templates(lines, tree).join(
            templates.select("template_id", "template").distinct(), "template_id"
        )
        return settle(template_counts.select("template", "n_documents"))


def _filter_recurring_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    counts = lines.groupBy("template_id").agg(
        count_distinct("text_hash").alias("n_documents")
    )
    return counts.filter(col("n_documents") >= tree.min_documents)


def _mask_tokens(line: Column) -> Column:
    """Mask tokens that contain a digit and normalize whitespace. Most lines need neither and skip tokenization."""
    tokens = transform(
        split_words(line),
        lambda token: when(token.rlike("[0-9]"), WILDCARD).otherwise(token),
    )
    needs_normalization = (
        line.startswith(" ")
        | line.endswith(" ")
        | line.contains("  ")
        | line.rlike(r"[0-9\x09-\x0D]")
    )
    return when(needs_normalization, array_join(tokens, " ")).otherwise(line)


def _leaf_key(masked_line: Column, tree: TemplateTree) -> Column:
    n_spaces = octet_length(masked_line) - octet_length(replace(masked_line, lit(" ")))
    return xxhash64(n_spaces, substring_index(masked_line, " ", tree.leading_tokens))


def _parse_lines(
    docs: DataFrame, tree: TemplateTree, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return candidate lines with their ``template_id``, and the ``template`` per ``shape`` (masked line hash)."""
    masked_lines = explode_lines(docs).withColumn("line", _mask_tokens(col("line")))
    lines = scratch.keep(
        masked_lines.withColumns(
            {"leaf": _leaf_key(col("line"), tree), "shape": xxhash64("line")}
        )
    )
    frequent_leaves = (
        lines.groupBy("leaf").count().filter(col("count") >= tree.min_documents)
    )
    lines = scratch.keep(
        lines.join(scratch.lookup(frequent_leaves), "leaf", "left_semi")
    )

    counts = lines.groupBy("shape").agg(count_distinct("text_hash").alias("n"))
    distinct_lines = (
        lines.select("leaf", "shape", "line")
        .dropDuplicates(["shape"])
        .join(counts, "shape")
    )
    distinct_lines = scratch.keep(distinct_lines).withColumn(
        "tokens", split("line", " ")
    )
    templates = scratch.keep(_mine_templates(distinct_lines, tree, scratch))
    return (
        scratch.keep(
            lines.drop("leaf", "line").join(templates.drop("template"), "shape")
        ),
        templates,
    )


def _mine_templates(
    distinct_lines: DataFrame, tree: TemplateTree, scratch: Scratch
) -> DataFrame:
    """Derive a template for each distinct line that shares enough tokens with other lines in its leaf."""
    tokens = distinct_lines.select(
        "leaf", "shape", "n", posexplode("tokens").alias("position", "token")
    )
    tokens = tokens.select(
        "shape", "n", "position", xxhash64("leaf", "position", "token").alias("slot")
    )
    frequent_tokens = (
        tokens.groupBy("slot")
        .agg(F.sum("n").alias("support"))
        .filter(col("support") >= tree.min_documents)
    )
    ranked = sort_array(collect_list(struct("support", "position")), asc=False).alias(
        "ranked"
    )
    distinct_lines = distinct_lines.join(
        tokens.join(scratch.keep(frequent_tokens), "slot").groupBy("shape").agg(ranked),
        "shape",
    )

    # The least frequent required token sets the baseline. Tokens with at most half its support are variable fields.
    n_constant = ceil(size("tokens") * tree.similarity_percent / 100).cast("int")
    distinct_lines = distinct_lines.withColumn(
        "bar", get("ranked", n_constant - 1)["support"]
    ).filter("bar IS NOT NULL")
    constant_positions = F.filter(
        "ranked", lambda token: 2 * token["support"] > col("bar")
    )["position"]

    def render_template(tokens: Column) -> Column:
        variable_positions = array_except(
            sequence(lit(0), size(tokens) - 1), constant_positions
        )
        fields = concat(
            transform(
                constant_positions,
                lambda pos: struct(pos.alias("at"), tokens[pos].alias("token")),
            ),
            transform(
                variable_positions,
                lambda pos: struct(pos.alias("at"), lit(WILDCARD).alias("token")),
            ),
        )
        return array_join(sort_array(fields)["token"], " ")

    templates = distinct_lines.select(
        "shape", let(col("tokens"), render_template).alias("template")
    )
    return templates.withColumn("template_id", xxhash64("template"))
