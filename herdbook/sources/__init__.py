"""Sources and sinks: pedigree documents, the registry, staging, reports and JSON output."""
