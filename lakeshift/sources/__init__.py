"""Readers: files, databases over JDBC, catalog queries and dataset discovery."""
