"""DataFrame-to-DataFrame operators; column names are arguments, storage is never touched."""
