"""Operators for preparing training text: filtering, deduplication, extraction, mixing and tokenizing.

Every operator takes and returns DataFrames. Work that Spark's functions cannot
express runs on Arrow batches inside Spark tasks; nothing data-sized passes
through the driver, and no operator caps, samples or drops rows.
"""
