"""Typed readers, the upload-line parser, and where and how jobs publish tables."""
