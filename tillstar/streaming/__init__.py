"""Structured Streaming jobs that incrementally update a store's tables as files arrive.

Order lines can arrive months late and must still be counted, so a watermark could never evict state. State is
therefore stored in tables rather than on executors, and each micro-batch reads only the months it affects.
"""
