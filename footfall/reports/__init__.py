"""Session and event reports. They take and return DataFrames and write only checkpoints."""
