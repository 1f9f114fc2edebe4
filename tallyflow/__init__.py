"""tallyflow: keyed summaries, windowed counts and stream jobs over text feeds,
dropped files, purchases, ratings, card transactions and ad events, written
as Spark DataFrame and Structured Streaming plans."""

__version__ = "0.1.0"
