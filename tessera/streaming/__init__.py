"""Structured Streaming jobs over arriving Parquet files.

Every job keeps its progress and operator state in a checkpoint folder, so a
stopped job resumes where it left off.  All results go through
``foreachBatch`` into Parquet tables whose files are not rewritten by later
micro-batches.  Replaying a micro-batch after a failure changes nothing, and
rows count however late they arrive.
"""
