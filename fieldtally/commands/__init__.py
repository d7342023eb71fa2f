"""CLI jobs, grouped by topic. Each is a thin wrapper that maps its options to a library call."""

from fieldtally.commands import loads, publishing, repairs, streams
from fieldtally.commands.options import JOBS

__all__ = ["JOBS", "loads", "publishing", "repairs", "streams"]
