"""Readers and writers: declared table schemas, landing-area listing, model registry, snapshot sinks."""
