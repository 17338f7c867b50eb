"""Structured Streaming jobs that keep lake tables current as files arrive.

No job sets a watermark, because late data must always be counted. Every job can be stopped at
any point and restarted from its checkpoint without data loss or duplicates.
"""
