"""Column-level building blocks: text cleanup, strict parsing, quarters, money, CSV text."""
