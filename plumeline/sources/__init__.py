"""Sources and sinks: the fleet's tables, landed payloads, the curve sheet, the archive and the extracts."""
