"""Data sources and sinks: input schemas, API payloads, the warehouse and file exports."""
