"""Readers and writers: tables, feeds, archive files, topics and documents."""
