"""Readers and writers: the dictionary dump, file sinks and the model store."""
