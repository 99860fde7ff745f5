"""Readers and writers for the raw vendor tables and the stored panels."""
