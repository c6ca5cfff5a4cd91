"""Structured Streaming jobs that incrementally update tables as events arrive.

The cost of a micro-batch depends on its own size, not on the amount of stored data. State from earlier batches is
looked up by key in Spark's RocksDB state store. Changes are appended to a `ChangeTable`, which merges them on
read and compacts them on a schedule.

Events can arrive days late and duplicates weeks late, and all must be accounted for. There is therefore no watermark:
state is retained on disk indefinitely, and results do not depend on arrival order.
"""
