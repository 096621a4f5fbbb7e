"""Readers and writers for tables with declared schemas, CSV, JDBC, REST services and day-partitioned storage."""
