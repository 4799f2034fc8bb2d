"""Incrementally update stored tables as fetches and files arrive.

Corrections can arrive weeks late and must still be applied, so a watermark could never safely evict state. State is
kept in partitioned tables instead, and each micro-batch updates only the affected partitions.
"""
