"""DataFrame-to-DataFrame jobs: analysis, vocabulary maps, indexing and search."""
