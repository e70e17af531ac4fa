"""Readers and writers: text and CSV files, JDBC databases and partitioned message logs."""
