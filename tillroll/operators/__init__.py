"""DataFrame-to-DataFrame operators: sales, customers, ranking, reporting,
generation, model calls, transcripts and tool events."""
