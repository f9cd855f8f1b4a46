"""Readers and writers: raw tables, landing zone, files, web APIs and JDBC."""
