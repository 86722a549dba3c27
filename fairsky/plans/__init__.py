"""Multi-step jobs that write their results to a warehouse."""
