"""Streaming reports that update incrementally as data arrives.

Each module's ``start`` takes streaming DataFrames from any replayable source, and an output directory
that also holds the stream's checkpoint. Its ``read`` returns the current result. When restarted with
the same directory, a stream resumes from its checkpoint with exactly-once semantics.

Orders can arrive months late and must all be included, so no stream sets a watermark.
"""
