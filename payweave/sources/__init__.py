"""Scans and sinks: typed table reads, request-log parsing, rate payloads."""
