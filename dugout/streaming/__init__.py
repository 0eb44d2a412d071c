"""Streaming jobs that update results incrementally as rows arrive.

Rows can arrive weeks late or be duplicated and must still count exactly once, so these streams set
no watermark. State grows over a season; run one stream per season, on the RocksDB state store.
"""
