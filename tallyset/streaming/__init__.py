"""Structured Streaming jobs over arriving lines.

Lines arrive as Parquet files with the ``text_lines`` schema, read in
arrival order.  Every job keeps its progress in a checkpoint folder and
writes each micro-batch's output under ``batch_id=<n>`` of its output
table, replacing that folder if the batch is replayed after a restart,
so a restart neither skips nor repeats rows.  Readers fold the batch
log into the current table.
"""
