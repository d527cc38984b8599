"""Structured Streaming jobs over the review feed.

Feed lines arrive as Parquet files of line rows (``line_id``,
``file_name``, ``line_no``, ``received_at``, ``line``) in a landing
folder.  Every job keeps its progress in a checkpoint folder, so a stop at
any point followed by a restart neither loses nor repeats a line.
"""
