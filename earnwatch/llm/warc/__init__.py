"""Support for web archive (WARC) files with one gzip member per record."""
