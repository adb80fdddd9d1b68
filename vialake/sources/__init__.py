"""Readers and writers: topic, lake layers, gazetteer, codes, routes, archive."""
