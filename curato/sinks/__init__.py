"""Writers: files, catalog tables and JDBC. Modes: error (default), append, overwrite."""
