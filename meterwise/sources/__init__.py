"""Readers and writers: raw tables, CSV, JDBC, the price catalog and the loader."""
