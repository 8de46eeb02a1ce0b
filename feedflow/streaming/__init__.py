"""Structured Streaming jobs: the feed and the staged batches read as streams.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off; outputs are written per micro-batch with overwrite, so a replayed batch
replaces its own output instead of adding a second copy.
"""
