"""Input schemas, table readers, CSV loaders and table sinks."""
