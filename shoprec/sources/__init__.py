"""Sources and sinks: delimited logs, manifests, storage listings and landing."""
