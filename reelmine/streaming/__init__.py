"""Structured Streaming jobs that incrementally update stored tables.

The jobs use no watermarks: late rows are never dropped, so results don't depend on arrival order
or batch size. State therefore grows with the number of keys, which is why `get_session` configures
the off-heap RocksDB state store.
"""
