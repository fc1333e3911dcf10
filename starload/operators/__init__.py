"""DataFrame operators over the stored tables and the staged lines."""
