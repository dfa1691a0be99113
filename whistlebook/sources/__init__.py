"""I/O for input tables, scratch storage, persisted tables, exports and data quality findings."""
