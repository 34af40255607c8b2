"""Readers and writers for tables, text manifests, image files, array files and models."""
