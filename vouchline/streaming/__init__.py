"""Structured Streaming jobs that process the exports incrementally as they arrive.

Every job takes a ``Inbox`` and a ``target`` folder for its output tables and checkpoint. Rerunning with the
same target resumes from the checkpoint. No job sets a watermark, because rows can arrive months late and must
still be counted. Results are therefore independent of micro-batch boundaries.
"""
