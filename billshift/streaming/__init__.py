"""Structured Streaming jobs over the ledger, invoices and adjustment requests.

Sources are file streams of Parquet files (new files are new rows); every
query keeps its progress in a checkpoint folder, so a restart neither loses
nor repeats rows.  Aggregations run in update mode without a watermark
because every row must count however late it arrives; their state holds one
entry per group (client and currency, day and currency, gateway reference).
"""
