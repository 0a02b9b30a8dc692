"""Structured Streaming versions of the incremental jobs.

Every job reads its table as a file stream with a declared schema, keeps
its progress (and any state) in a checkpoint folder, and writes through an
append-only sink partitioned by ``batch_id``.  A micro-batch replayed after
a restart repeats exactly the rows it wrote before, and the readers drop
such repeats, so results are exactly-once without overwriting anything.
"""
