"""Reading sources and writing staged, rejected and warehouse tables."""

from fleetmart.sources.staging import Zone, read_stage, stage, write_rejects
from fleetmart.sources.tables import read_source, read_sources

__all__ = ["Zone", "read_source", "read_sources", "read_stage", "stage", "write_rejects"]
