"""DataFrame -> DataFrame transforms; no operator reads or writes storage itself."""
