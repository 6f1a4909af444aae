"""Readers and writers: catalog tables, delimited text, JSON, XML and JDBC."""
