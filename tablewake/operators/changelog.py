"""Read a CDC change log: one entry per changed row, ordered by its transaction's log position (LSN).

Inserts and updates carry the after image and deletes the before image. A position is an integer or, since real
LSNs exceed 64 bits, a binary value compared as unsigned bytes. Binary positions are hex strings in Python.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import BinaryType

from tablewake.functions.columns import (
    DELETE,
    INSERT,
    MARKER,
    UPDATE,
    UPSERT,
    quote_identifiers,
    column,
    data_columns,
    quote_identifier,
    struct_of,
)
from tablewake.operators.apply import apply_changes, latest_per_key
from tablewake.operators.compare import NEW, OLD, pair_marker
from tablewake.operators.markers import as_expression, nullify_delete_payloads, mark

Position = int | str


@dataclass(frozen=True)
class LogFormat:
    """The metadata columns and operation codes of a change log.

    ``sequence`` orders entries within a transaction; it may be ``None`` if keys change at most once per transaction.
    Entries whose code is not in ``op_codes`` are ignored. That includes update before images, whose code is
    ``before_image``; these are used only by a ``LogView``.
    """

    position: str = "start_lsn"
    sequence: str | None = "seq_val"
    operation: str = "op"
    committed: str | None = "committed_at"
    op_codes: Mapping[str | int, int] = field(
        default_factory=lambda: {"I": INSERT, "U": UPDATE, "D": DELETE}
    )
    other: Sequence[str] = ()
    before_image: str | int | None = None

    @property
    def order(self) -> list[str]:
        return [name for name in (self.position, self.sequence) if name]

    @property
    def strict_order(self) -> list[str]:
        """The ``order`` columns, plus the operation code as a tiebreaker if updates have before and after images."""
        return (
            self.order if self.before_image is None else [*self.order, self.operation]
        )

    @property
    def marker(self) -> Column:
        """The entry's operation as a landing marker."""
        operation = column(self.operation)
        return coalesce(
            *(when(operation == code, marker) for code, marker in self.op_codes.items())
        )

    def code_of(self, marker: int) -> str | int:
        return next(
            code
            for code, mapped_marker in self.op_codes.items()
            if mapped_marker == marker
        )

    def table_columns(self, log: DataFrame) -> list[str]:
        metadata_cols = (*self.order, self.operation, self.committed, *self.other)
        return [name for name in data_columns(log) if name not in metadata_cols]


DEFAULT_FORMAT = LogFormat()
# The columns and operation codes of a database's native CDC capture tables.
CAPTURE_TABLE_FORMAT = LogFormat(
    position="__$start_lsn",
    sequence="__$seqval",
    operation="__$operation",
    committed=None,
    op_codes={1: DELETE, 2: INSERT, 4: UPDATE},
    other=("__$end_lsn", "__$update_mask", "__$command_id"),
    before_image=3,
)


@dataclass(frozen=True)
class LogView:
    """A projection (``columns``, including the keys) and row filter (``condition``). ``None`` selects all."""

    columns: Sequence[str] | None = None
    condition: Column | str | None = None

    @property
    def includes(self) -> Column:
        return lit(True) if self.condition is None else as_expression(self.condition)

    def of(self, table: DataFrame) -> DataFrame:
        return table.filter(self.includes).select(
            *quote_identifiers(self.columns or table.columns)
        )


def position_literal(position: Position) -> Column:
    return lit(bytes.fromhex(position) if isinstance(position, str) else position)


def position_output(
    position: Column, log: DataFrame, form: LogFormat = DEFAULT_FORMAT
) -> Column:
    """Format a log position for use in Python, hex-encoding it if it is binary."""
    return (
        F.hex(position)
        if log.schema[form.position].dataType == BinaryType()
        else position
    )


def log_bounds(log: DataFrame, form: LogFormat = DEFAULT_FORMAT) -> DataFrame:
    """Return one row with the log's ``min_lsn`` and ``max_lsn``, both null if the log is empty."""
    position = column(form.position)
    return log.agg(
        position_output(F.min(position), log, form).alias("min_lsn"),
        position_output(F.max(position), log, form).alias("max_lsn"),
    )


def entries_between(
    log: DataFrame,
    after_lsn: Position | None,
    to_lsn: Position | None,
    form: LogFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Return entries of any operation in ``(after_lsn, to_lsn]``. ``None`` leaves that end unbounded."""
    if after_lsn is not None:
        log = log.filter(column(form.position) > position_literal(after_lsn))
    if to_lsn is not None:
        log = log.filter(column(form.position) <= position_literal(to_lsn))
    return log


def get_latest_position(
    log: DataFrame, after_lsn: Position | None = None, form: LogFormat = DEFAULT_FORMAT
) -> Position | None:
    """Return the highest position above ``after_lsn``, or ``None`` if the log has no newer entries."""
    return log_bounds(entries_between(log, after_lsn, None, form), form).first().max_lsn


def get_all_changes(
    log: DataFrame,
    from_lsn: Position | None = None,
    to_lsn: Position | None = None,
    form: LogFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Return every insert, update and delete in an inclusive LSN range."""
    if from_lsn is not None:
        log = log.filter(column(form.position) >= position_literal(from_lsn))
    return entries_between(log, None, to_lsn, form).filter(
        column(form.operation).isin(*form.op_codes)
    )


def get_latest_changes(
    log: DataFrame,
    keys: Sequence[str],
    from_lsn: Position | None = None,
    to_lsn: Position | None = None,
    form: LogFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Return the latest entry per key in the range. Unlike net changes, these are valid for any prior table state."""
    return latest_per_key(
        get_all_changes(log, from_lsn, to_lsn, form), keys, form.strict_order
    )


def get_net_changes(
    log: DataFrame,
    keys: Sequence[str],
    from_lsn: Position | None = None,
    to_lsn: Position | None = None,
    form: LogFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Return the latest entry per key in the range, with the net operation of all that key's entries.

    A key that starts with an insert nets to an insert, or is dropped if it ends with a delete. Any other key
    nets to a delete if it ends with a delete, and otherwise to an update.
    """
    entries = mark(get_all_changes(log, from_lsn, to_lsn, form), form.marker)
    latest = latest_per_key(
        entries,
        keys,
        form.strict_order,
        __first__=min_by(MARKER, struct_of(form.strict_order)),
    )
    is_new = col("__first__") == INSERT
    is_deleted = col(MARKER) == DELETE
    net_op = (
        when(is_new, form.code_of(INSERT))
        .when(is_deleted, form.code_of(DELETE))
        .otherwise(form.code_of(UPDATE))
    )
    return (
        latest.filter(~(is_new & is_deleted))
        .withColumn(form.operation, net_op)
        .drop("__first__", MARKER)
    )


def get_changes_after_lsn(
    log: DataFrame,
    keys: Sequence[str],
    lsn: Position | None,
    net: bool = False,
    form: LogFormat = DEFAULT_FORMAT,
) -> tuple[DataFrame, Position | None]:
    """Return all or net changes after the last consumed LSN, and the next LSN to checkpoint.

    The new LSN is read first and used as the upper bound, so entries committed in the meantime are
    left for the next call.
    """
    latest_lsn = get_latest_position(log, lsn, form)
    pending = (
        log.limit(0)
        if latest_lsn is None
        else entries_between(log, lsn, latest_lsn, form)
    )
    changes = (
        get_net_changes(pending, keys, form=form)
        if net
        else get_all_changes(pending, form=form)
    )
    return changes, lsn if latest_lsn is None else latest_lsn


def log_to_markers(
    log: DataFrame,
    keys: Sequence[str],
    form: LogFormat = DEFAULT_FORMAT,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert log entries to landing rows. Deletes carry only the key and the log columns named in ``keep``."""
    marked = mark(get_all_changes(log, form=form), form.marker)
    return nullify_delete_payloads(
        marked.select(*quote_identifiers([*form.table_columns(log), *keep]), MARKER),
        [*keys, *keep],
    )


def get_view_changes(
    log: DataFrame, keys: Sequence[str], view: LogView, form: LogFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return a view's net changes as landing rows. Rows entering the view are inserts and rows leaving it are deletes.

    A key's first entry provides its before image and its last entry the after image, so the table is not read.
    Changes that do not affect the view are dropped. If the log has no before images, the previous row is unknown,
    so every changed key produces an upsert or a delete.
    """
    view_cols = view.columns or form.table_columns(log)
    is_after = form.marker.isin(INSERT, UPDATE)
    is_before = (form.marker == DELETE) | (column(form.operation) == form.before_image)
    image = when(view.includes, struct_of(view_cols))
    sort_key = struct_of(form.strict_order)
    pairs = (
        log.filter(is_before | is_after)
        .groupBy(*quote_identifiers(keys))
        .agg(
            min_by(when(is_before, image), sort_key).alias(OLD),
            max_by(when(is_after, image), sort_key).alias(NEW),
        )
    )
    if form.before_image is None:
        marker = expr(f"IF({NEW} IS NULL, {DELETE}, {UPSERT})")
    else:
        marker = when(coalesce(OLD, NEW).isNotNull(), pair_marker(pairs))
    output_cols = (
        quote_identifier(name) if name in keys else f"{NEW}.{quote_identifier(name)}"
        for name in view_cols
    )
    return pairs.select(*output_cols, marker.alias(MARKER)).filter(
        f"{MARKER} IS NOT NULL"
    )


def apply_log(
    table: DataFrame,
    log: DataFrame,
    keys: Sequence[str],
    form: LogFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Apply the latest log entry for each key to the table."""
    return apply_changes(
        table,
        log_to_markers(get_latest_changes(log, keys, form=form), keys, form),
        keys,
    )


def count_transaction_entries(
    log: DataFrame, form: LogFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Count the entries at each log position as ``n_entries``."""
    return log.groupBy(column(form.position)).agg(count("*").alias("n_entries"))


def check_saved_positions(
    log: DataFrame, saved_lsns: Sequence[Position], form: LogFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return the log bounds, backlog and ``position_state`` for each consumer's saved position.

    A position is ``expired`` if it precedes the oldest retained entry, otherwise ``behind`` or ``current``.
    All consumers are checked in one pass over the log.
    """
    position = column(form.position)

    def build_state(lsn: Position) -> Column:
        is_pending = position > position_literal(lsn)
        state = when(F.min(position) > position_literal(lsn), "expired").when(
            bool_or(is_pending), "behind"
        )
        return struct(
            lit(lsn).alias("saved_lsn"),
            position_output(F.min(position), log, form).alias("min_lsn"),
            position_output(F.max(position), log, form).alias("max_lsn"),
            zeroifnull(F.sum(when(is_pending, col("n_entries")))).alias("n_pending"),
            count_if(is_pending).alias("n_pending_txns"),
            state.otherwise("current").alias("position_state"),
        )

    return (
        count_transaction_entries(log, form)
        .agg(array(*map(build_state, saved_lsns)).alias("states"))
        .select(inline("states"))
    )
