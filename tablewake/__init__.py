"""Table mirroring and change data capture on Apache Spark.

A source table is published to a landing zone as numbered batches of change rows, and the batches are
applied in order to a stored replica.

- ``functions``: column expressions.
- ``operators``: DataFrame transformations.
- ``sources`` and ``sinks``: readers and writers for databases, landing tables and replicas.
- ``plans``: restartable batch workflows built from the above.
- ``streaming``: streaming versions of those workflows.
- ``jobs``: prebuilt jobs over a card issuer's tables.
- ``llm``: text corpus preparation for model training; no other subpackage depends on it.
"""

from tablewake.operators.definitions import MirrorSpec
from tablewake.plans.consume import ApplyOptions, apply_landing, apply_tables
from tablewake.plans.detectors import (
    AuditStamps,
    Comparison,
    FullLoad,
    InclusiveStamps,
    LogChanges,
    Lookback,
)
from tablewake.plans.project import sync_project
from tablewake.plans.status import project_status
from tablewake.plans.sync import (
    continue_inherited,
    mirror_table,
    request_restart,
    sync_table,
)
from tablewake.session import build_session
from tablewake.sinks.control import ControlTable
from tablewake.sinks.replica import Replica
from tablewake.sources.database import JdbcSource, SparkSource
from tablewake.streaming.landing import stream_apply

__all__ = [
    "ApplyOptions",
    "AuditStamps",
    "Comparison",
    "ControlTable",
    "FullLoad",
    "InclusiveStamps",
    "JdbcSource",
    "LogChanges",
    "Lookback",
    "MirrorSpec",
    "Replica",
    "SparkSource",
    "apply_landing",
    "apply_tables",
    "build_session",
    "continue_inherited",
    "mirror_table",
    "project_status",
    "request_restart",
    "stream_apply",
    "sync_project",
    "sync_table",
]
