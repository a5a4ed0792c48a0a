"""Structured Streaming runners shared by the stream jobs."""

from reelstat.streaming.runner import StreamJob, StreamSettings, start_stream

__all__ = ["StreamJob", "StreamSettings", "start_stream"]
