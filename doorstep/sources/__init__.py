"""I/O for tables, stored schemas and working folders on any file system that Spark supports."""
