"""Sensor and event analytics on Spark: windows, alerts, late data, topics and replication."""

from gaugeworks.microbatch.pace import Pace
from gaugeworks.sources.workspace import Workspace

__all__ = ["Pace", "Workspace"]
