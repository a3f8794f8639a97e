"""Readers and writers: Parquet vault tables, versioned table store, vault folders, JDBC."""
