"""Readers with declared schemas for the audit tables, and the library's sinks."""
