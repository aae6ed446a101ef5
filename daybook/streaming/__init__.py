"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

Each job processes the available files, stops, and returns its table. Rerunning it with the same
``output`` resumes from its checkpoint. No job uses a watermark, so late data is never dropped.
"""
