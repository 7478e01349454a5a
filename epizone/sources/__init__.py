"""Data sources and sinks: input tables, drop folders, outputs and exports."""
