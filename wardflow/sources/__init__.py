"""Declared schemas, table readers, CSV loaders and the warehouse writer."""
