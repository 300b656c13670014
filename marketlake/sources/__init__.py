"""Readers and writers: delimited files, relational databases, the bronze, silver and gold
layers, the catalog, and result exports."""
