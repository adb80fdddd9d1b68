"""Running Structured Streaming queries: triggers, checkpoints, completion."""

__all__ = []
