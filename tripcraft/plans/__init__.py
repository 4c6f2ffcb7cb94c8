"""Jobs: ingestion, layer refresh, exports, and the size-checked join helpers they use."""
