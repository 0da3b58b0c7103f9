"""Structured Streaming jobs that incrementally update stored tables.

Each job takes a streaming DataFrame and a target table, and returns a ``DataStreamWriter`` that
checkpoints inside the table's directory. Use ``sinks.catch_up`` to process the available data; for
a long-running query, set a trigger and call ``start``.

Reports can arrive months late and must not be dropped, so no job sets a watermark. Spark's state
store holds only state bounded by the number of dates. State that grows with the number of areas is
kept in the target table itself.
"""
