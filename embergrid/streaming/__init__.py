"""Structured Streaming jobs. None uses a watermark, because hotspots can arrive days late and must not be dropped."""
