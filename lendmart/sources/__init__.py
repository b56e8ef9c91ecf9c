"""Feed readers and partitioned layer-table sinks."""
