"""Structured Streaming jobs that ingest file deliveries and the live till feed.

No job uses a watermark, because messages must be processed no matter how late they arrive.
"""
