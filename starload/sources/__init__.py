"""Sources: staged CSV lines, CSV files on disk, JDBC tables and run results."""
