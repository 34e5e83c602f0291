"""Sources and sinks: delimited text files, register tables and versioned result tables."""
