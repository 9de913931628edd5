"""DataFrame -> DataFrame transforms. Nothing here writes or collects rows."""
