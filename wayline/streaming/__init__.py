"""Structured Streaming jobs.

No job uses a watermark: rows can arrive days late, and none may be dropped.
Results are independent of arrival order, micro-batch boundaries and restarts.
Each job's `start` accepts streaming DataFrames from any source and resumes from
the checkpoint in its warehouse, so rerunning a `stream_*` function with the
same `warehouse_dir` reads only new files.
"""
