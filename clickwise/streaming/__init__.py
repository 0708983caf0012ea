"""Structured Streaming jobs over arriving click records, feed lines and request clicks.

Every job keeps its progress in a checkpoint folder and writes exactly once: either through
Spark's file sink (whose metadata log commits each micro-batch) or through
``BatchTableWriter``, which stores each micro-batch's output under its batch id and skips
batches already committed, so a restart never loses or doubles rows.
"""
