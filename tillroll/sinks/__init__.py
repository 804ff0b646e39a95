"""Targets for publishing reports in five data models.

A target defines the data model, and its store defines the destination: a lake, a database, or
any system with a Spark connector. All writes run on the executors.
"""

from tillroll.sinks.documents import DocumentTarget
from tillroll.sinks.graph import GraphTarget
from tillroll.sinks.key_value import KeyValueTarget
from tillroll.sinks.target import Edition, Layout, RelationalTarget, Target
from tillroll.sinks.wide_column import WideColumnTarget

TARGETS = {
    target.kind: target
    for target in (
        RelationalTarget,
        WideColumnTarget,
        DocumentTarget,
        GraphTarget,
        KeyValueTarget,
    )
}

__all__ = [
    "TARGETS",
    "DocumentTarget",
    "Edition",
    "GraphTarget",
    "KeyValueTarget",
    "Layout",
    "RelationalTarget",
    "Target",
    "WideColumnTarget",
]
