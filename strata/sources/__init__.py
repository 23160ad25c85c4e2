"""Sources and sinks: declared-schema reads of the feeds and run history, and publishing."""

from strata.sources.feeds import conform, feed_path, read_as_found, read_declared
from strata.sources.schemas import DECLARED

__all__ = ["DECLARED", "conform", "feed_path", "read_as_found", "read_declared"]
