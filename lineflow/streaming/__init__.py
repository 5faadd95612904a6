"""Structured Streaming versions of the batch loads and reports.

Each stream reads new files from a directory and uses the same operators as its batch counterpart.
Data can arrive days late and must not be dropped, so no stream uses a watermark; per-key state is
stored in tables instead (see ``summaries``). Results are independent of micro-batch boundaries,
delivery order and restarts.
"""
