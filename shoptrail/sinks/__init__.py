"""Writers for result databases, day-partitioned directories and tables updated by streaming jobs."""
