"""Readers and writers: landed responses, the video topic, stored results."""
