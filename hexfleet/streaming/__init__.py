"""Structured Streaming jobs over arriving ping and upload files.

sources (file streams), enrich (enriched-ping sink), alerts (stateful count
thresholds), features (truck-day feature and decision state) and uploads (CSV
upload ingest).
"""
