"""Readers and writers: Parquet tables, CSV drops, Excel workbooks, file shares and SQL databases."""
