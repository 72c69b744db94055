"""Structured Streaming jobs that update tables incrementally as files arrive.

Each ``start_`` function consumes a :class:`~auscult.streaming.feeds.FileFeed` and, on restart, resumes from the
checkpoint in its output folder. Each ``stream_`` function replays a stored table through the same code and returns
the final result. No job uses a watermark, because records can arrive months late and must not be dropped.
"""
