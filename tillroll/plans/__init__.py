"""Plans: the staging, normalized, mart, metric, report and direct builds composed from operators."""
