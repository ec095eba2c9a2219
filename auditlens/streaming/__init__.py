"""Structured Streaming jobs: continuous ingest of raw batches and live alerts.

Each job keeps its progress in a checkpoint folder (on shared storage) so a
stopped job resumes without loss or repeats. Late records are never dropped:
ingest detects repeated ids against the stored table rather than by a
watermark, and the alert jobs recompute whatever a late record affects.
"""
