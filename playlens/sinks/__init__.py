"""Writers: Parquet, CSV, text and JSON tables, keyed upserts and SQL tables.

Every writer fails loudly: errors propagate to the caller instead of being
printed and dropped.
"""
