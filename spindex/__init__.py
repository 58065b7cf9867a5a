"""spindex: a positional inverted index and phrase search engine on Apache Spark.

Documents are analyzed (lowercased, tokenized, filtered to letter tokens,
Porter-stemmed, stripped of stop words), turned into a positional index of
``(term, doc_id, positions)`` rows stored as Parquet, and searched with whole
batches of term and phrase queries expressed as DataFrame joins.

The package is organised by role:

* :mod:`spindex.functions` -- column expressions (tokenizer rules, Porter steps,
  number spelling, Python-literal rendering).
* :mod:`spindex.operators` -- DataFrame-to-DataFrame jobs (analysis, vocabulary
  jobs, index construction, search, segment maintenance, request logs).
* :mod:`spindex.sources` -- readers and writers (tables, text files, Parquet and
  text-format indexes).
* :mod:`spindex.plans` -- end-to-end jobs that take a folder of input tables.
* :mod:`spindex.streaming` -- Structured Streaming jobs over request and change feeds.
"""

__version__ = "0.1.0"
