"""The incremental jobs driven by Structured Streaming: file-stream sources,
checkpointed progress and state, and batch-versioned result tables."""
