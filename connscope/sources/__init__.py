"""Readers and writers: raw landed records, the cleaned table and the quality log."""
