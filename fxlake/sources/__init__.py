"""Readers and writers: wide sheets, the quote feed, stored tables, the lake sink."""
