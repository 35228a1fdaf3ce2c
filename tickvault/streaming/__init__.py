"""Structured Streaming jobs: the live quote sink, the trade feed producer
and a watermarked bar aggregate."""
