"""Column-level building blocks: payload decoding, time parsing, flags, lookups."""
