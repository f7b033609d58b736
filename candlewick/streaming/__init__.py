"""Structured Streaming loads: checkpointed queries with per-batch sinks, and the stream jobs."""

from candlewick.streaming.load import run_until_done, start_load

__all__ = ["run_until_done", "start_load"]
