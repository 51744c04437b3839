"""Operators that prepare web text for training language models, as Spark jobs."""
