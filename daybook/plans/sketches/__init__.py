"""Approximate aggregations using fixed-size sketches to avoid the large shuffles of exact ones."""
