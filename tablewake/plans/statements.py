"""A stored table with change data capture. Bulk statements modify it and append to its change log atomically."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewake.errors import DefinitionError
from tablewake.operators.capture import (
    capture_delete,
    capture_update,
    classify_insert_candidates,
    capture_classified_inserts,
)
from tablewake.operators.changelog import LogFormat, get_latest_changes, log_to_markers
from tablewake.operators.markers import mark_only_insert
from tablewake.operators.schema import union_evolving
from tablewake.sinks.replica import Replica

# Statements are numbered from 1, and that number is the LSN of their log entries.
STATEMENT_LOG = LogFormat(position="lsn", sequence=None, committed=None)

_LOG = "log"
_INSERT_CANDIDATES = "offers"


@dataclass(frozen=True)
class Insert:
    """A bulk insert. Rows are deduplicated by key, keeping the first by the ``order`` columns."""

    rows: DataFrame
    order: Sequence[str] | None = None


@dataclass(frozen=True)
class Update:
    where: Column | str
    assignments: Mapping[str, Column | str]


@dataclass(frozen=True)
class Delete:
    where: Column | str


Statement = Insert | Update | Delete


class CapturedTable:
    """A table with a change log. ``initial`` holds its starting rows and is only needed until the first commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        initial: DataFrame | None = None,
    ):
        self.keys = keys
        self._table = Replica(spark, path, keys)
        self._store = self._table.store
        self._initial = initial

    def rows(self) -> DataFrame:
        return self._table.read()

    def log(self) -> DataFrame:
        """Return all change log entries in the ``STATEMENT_LOG`` format."""
        return self._store.read(_LOG)

    def offers(self) -> DataFrame:
        """Return every insert candidate with its statement's ``lsn`` and its ``outcome``."""
        return self._store.read(_INSERT_CANDIDATES)

    def execute(self, first: Statement, *rest: Statement) -> None:
        """Execute statements in order as one atomic commit. After the first call, only changed rows are written."""
        parent = self._table.version()
        is_new = not parent.number and self._initial is not None
        table_df = self._initial if is_new else self._table.read(parent)
        audit_tables = {
            name: parent.tables[name]
            for name in (_LOG, _INSERT_CANDIDATES)
            if name in parent.tables
        }

        def append_audit_rows(name: str, df: DataFrame) -> DataFrame:
            written = self._store.write(df)
            audit_tables[name] = (
                audit_tables[name] + written if name in audit_tables else written
            )
            return self._store.scan(written)

        log_dfs = []
        for lsn, statement in enumerate(
            (first, *rest), parent.progress.get("lsn", 0) + 1
        ):
            match statement:
                case Insert(insert_df, order):
                    candidates_df = classify_insert_candidates(
                        table_df, insert_df, self.keys, order
                    ).withColumn("lsn", lit(lsn).cast("bigint"))
                    result = capture_classified_inserts(
                        table_df,
                        append_audit_rows(_INSERT_CANDIDATES, candidates_df),
                        lsn,
                        STATEMENT_LOG,
                    )
                case Update(condition, assignments):
                    if set(assignments) & set(self.keys):
                        raise DefinitionError(
                            "a key cannot be updated; delete the row and insert it anew"
                        )
                    result = capture_update(
                        table_df, condition, assignments, lsn, STATEMENT_LOG
                    )
                case Delete(condition):
                    result = capture_delete(table_df, condition, lsn, STATEMENT_LOG)
                case _:
                    raise TypeError(f"not a statement: {statement!r}")
            table_df = result.table
            log_dfs.append(result.log)

        latest_df = get_latest_changes(
            append_audit_rows(_LOG, union_evolving(log_dfs)),
            self.keys,
            form=STATEMENT_LOG,
        )
        changes_df = (
            mark_only_insert(table_df)
            if is_new
            else log_to_markers(latest_df, self.keys, STATEMENT_LOG)
        )
        self._table.commit(
            self._table.prepare(
                parent,
                changes_df,
                one_row_per_key=True,
                alongside=audit_tables,
                lsn=lsn,
            )
        )
