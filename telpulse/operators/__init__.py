"""Generic DataFrame operators: survivors per key, global ranks and tiles,
as-of and lookback joins, exact quantiles, exact blocked nearest
neighbours, and sinks.

They are written so that a hot key (one account holding a large share of the
rows) never lands a whole group in one task: survivors use partial
aggregation, global ranks use a range-partitioned sort with broadcast
partition offsets.
"""
