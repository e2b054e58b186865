"""Structured Streaming versions of the ingest and counting jobs."""

from poilens.streaming.activity import read_edit_activity, start_edit_activity
from poilens.streaming.current import (
    amenity_stream, start_current_restaurants, read_current_nodes, read_current_restaurants,
    start_branch_counts, read_branch_counts,
)

__all__ = [
    "amenity_stream", "start_current_restaurants", "read_current_nodes", "read_current_restaurants",
    "start_branch_counts", "read_branch_counts", "start_edit_activity", "read_edit_activity",
]
