"""Readers and writers for input tables, downloaded files, the star schema and published outputs."""
