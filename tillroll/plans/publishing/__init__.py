"""Jobs that publish all fourteen reports, standalone or as the final stage of a full refresh."""

from tillroll.plans.publishing.jobs import (
    publish_all,
    publish_documents,
    publish_graph_nodes,
    publish_key_value,
    publish_relational,
    publish_wide_column,
)
from tillroll.plans.publishing.refresh import full_refresh

__all__ = [
    "full_refresh",
    "publish_all",
    "publish_documents",
    "publish_graph_nodes",
    "publish_key_value",
    "publish_relational",
    "publish_wide_column",
]
