"""Readers and writers: landed tables, staging JSON and the bronze layer."""
