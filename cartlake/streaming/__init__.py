"""Structured Streaming: helpers to start and await queries, and incrementally updated tables."""
