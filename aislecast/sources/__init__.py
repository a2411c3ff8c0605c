"""I/O for named tables, text logs, snapshots, feature files and shared directories."""
