"""Jobs that compose operators and sinks: refreshes, merges and the daily run."""
