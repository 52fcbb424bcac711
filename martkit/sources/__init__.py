"""Readers and writers: operational databases (JDBC), the mart catalog, and files."""
