"""Mirror definitions: control table rows that hold each mirror's configuration and sync progress."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from tablewake.functions.json_text import parse_string_array
from tablewake.functions.stamps import is_valid_cursor

# The values of change_detection_mode, spelled exactly as stored in control tables.
CONDITION = "condition"
ONLY_INSERT = "only_insert"
COMPARISON = "comparation"
QUERY_MODES = (CONDITION, ONLY_INSERT, COMPARISON)
CHANGE_LOG = "change_log"

DEFINITION_SCHEMA = """
    def_id bigint, project_name string, connection_name string, query_name string, base_query string,
    unique_keys string, timestamp_keys string, change_detection_mode string, change_detection_code string,
    next_file_sequence bigint, saved_cursor string, active boolean, created_at timestamp_ntz"""
# Log-based definitions also store queries for the latest LSN, the full table and its change log,
# and specify which log entries and columns to publish.
LOG_QUERY_COLUMNS = """
    query_new_lsn string, query_full string, query_incremental string, log_reading string, log_columns array<string>"""


@dataclass(frozen=True)
class MirrorSpec:
    """A parsed mirror definition. ``keys`` and ``stamps`` are ``None`` if their stored text cannot be parsed.

    Queries, and the ``condition`` that distinguishes updates from inserts, use the source's SQL dialect.

    In ``change_log`` mode, ``position_query`` returns one row with the latest LSN and, optionally, the earliest
    available LSN; a mirror whose checkpoint precedes the latter is rejected. ``changes_query`` selects the log, and
    may filter it by ``:saved_lsn`` and ``:new_lsn``. See ``LogChanges`` for ``reading``. ``columns`` and
    ``condition``, which is Spark SQL in this mode, restrict the mirror to a ``LogView`` of the table.
    """

    name: str
    base_query: str
    keys: Sequence[str] | None
    stamps: Sequence[str] | None
    mode: str
    condition: str | None = None
    connection: str | None = None
    def_id: int | None = None
    next_seq: int | None = None
    cursor: str | None = None
    active: bool = True
    needs_full_load: bool = True
    problems: Sequence[str] = ()
    position_query: str | None = None
    changes_query: str | None = None
    reading: str | None = None
    columns: Sequence[str] | None = None
    project: str | None = None

    @classmethod
    def from_row(cls, row: Row) -> "MirrorSpec":
        """Build a spec from a row returned by ``check_definitions``."""
        row_dict = row.asDict()
        return cls(
            def_id=row.def_id,
            connection=row.connection_name,
            name=row.query_name,
            base_query=row_dict.get("query_full") or row.base_query,
            keys=row.key_columns,
            stamps=row.timestamp_columns,
            mode=row.change_detection_mode,
            condition=row.change_detection_code,
            next_seq=row.next_file_sequence,
            cursor=row.saved_cursor or None,
            active=row.active,
            needs_full_load=row.next_load == "full",
            problems=row.problems,
            position_query=row_dict.get("query_new_lsn"),
            changes_query=row_dict.get("query_incremental"),
            reading=row_dict.get("log_reading"),
            columns=row_dict.get("log_columns"),
            project=row.project_name,
        )

    def to_row(self, def_id: int, project: str) -> tuple:
        """Return a tuple matching ``DEFINITION_SCHEMA`` and ``LOG_QUERY_COLUMNS``, with a null ``created_at``."""
        return (
            *(def_id, project, self.connection, self.name, self.base_query),
            *(
                json.dumps(list(self.keys)),
                json.dumps(list(self.stamps)),
                self.mode,
                self.condition,
            ),
            *(self.next_seq, self.cursor, self.active, None),
            *(
                self.position_query,
                self.changes_query and self.base_query,
                self.changes_query,
            ),
            *(self.reading, self.columns),
        )


def check_definitions(definitions: DataFrame) -> DataFrame:
    """Validate definitions, adding their parsed column lists, all ``problems`` found, and the ``next_load`` type.

    No source query is run, so invalid SQL is detected only during a sync. The ``change_log`` mode is
    valid only for definitions that have a ``query_incremental``, and their cursor is a log position.
    """
    name_counts = definitions.groupBy("project_name", "query_name").agg(
        count("*").alias("__namesakes__")
    )
    parsed = definitions.join(
        name_counts, ["project_name", "query_name"], "left"
    ).withColumns(
        {
            "key_columns": parse_string_array(col("unique_keys")),
            "timestamp_columns": parse_string_array(col("timestamp_keys")),
        }
    )
    mode = col("change_detection_mode")
    cursor = col("saved_cursor")
    has_log_query = (
        isnotnull("query_incremental")
        if "query_incremental" in definitions.columns
        else lit(False)
    )
    is_log_based = has_log_query & (mode == CHANGE_LOG)
    has_valid_cursor = when(is_log_based, cursor.rlike(r"\A[0-9A-Fa-f]+\z")).otherwise(
        is_valid_cursor(cursor)
    )
    error_conditions = {
        "bad_keys": isnull("key_columns"),
        "bad_timestamps": isnull("timestamp_columns"),
        "unknown_mode": ~mode.isin(*QUERY_MODES) & ~is_log_based,
        "no_timestamps": mode.isin(CONDITION, ONLY_INSERT)
        & (array_size("timestamp_columns") == 0),
        "no_condition": (mode == CONDITION)
        & expr("coalesce(trim(change_detection_code), '') = ''"),
        "no_keys": ((mode == COMPARISON) | is_log_based)
        & (array_size("key_columns") == 0),
        "bad_cursor": (cursor != "") & ~has_valid_cursor,
        "name_clash": col("__namesakes__") > 1,
    }
    problems = array_compact(
        array(*(when(condition, name) for name, condition in error_conditions.items()))
    )
    next_load = expr(
        "IF(saved_cursor != '' AND next_file_sequence >= 2, 'incremental', 'full')"
    )
    return parsed.withColumns({"problems": problems, "next_load": next_load}).drop(
        "__namesakes__"
    )
