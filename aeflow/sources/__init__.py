"""Sources and sinks: table reads, page replay, the per-term archive and the live search source."""
