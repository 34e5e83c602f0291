"""The inbox read as a stream, with results kept in stored tables."""
