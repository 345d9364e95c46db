"""Jobs: each reads a folder of source tables and runs a composed plan."""
