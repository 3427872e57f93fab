"""Sources and sinks: point tables, per-vessel CSV track files, predictions."""
