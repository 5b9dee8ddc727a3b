"""Streaming jobs that incrementally update the study's clinical concepts.

Results can arrive up to a year after sampling and late data must not be dropped, so no job uses a watermark.
State is stored in RocksDB, and each micro-batch writes only the changed rows.
"""
