"""Structured Streaming jobs that incrementally update tables as log files arrive.

Late data is always accepted, so a watermark could never evict state. The jobs therefore keep their
state in date-partitioned tables instead of executor state stores. A micro-batch reads only the
affected dates or hours and writes only the changed rows. Each table records its committed batches,
so replaying a batch after a failure is idempotent.
"""
