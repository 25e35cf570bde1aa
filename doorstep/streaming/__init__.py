"""Structured Streaming versions of the batch computations.

Uploads can arrive days late and no row may be dropped, so nothing here sets a watermark. Every job returns its
running query, checkpoints its progress, and resumes without losing or duplicating rows.
"""
