"""Structured Streaming versions of the keyed loads and the fetch-outcome counter."""
