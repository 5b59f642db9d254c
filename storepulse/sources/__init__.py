"""Table scans, text dumps and sinks (partition overwrite, publishing, key-value exports)."""
