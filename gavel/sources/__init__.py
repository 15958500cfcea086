"""Readers and writers: stored tables, the object lake, CSV files, JDBC."""
