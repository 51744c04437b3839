"""The refresh as a Structured Streaming query over landed feed files."""
