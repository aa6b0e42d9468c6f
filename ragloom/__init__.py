"""Retrieval and question answering over maintenance notes and manuals, on Spark.

Subpackages:

- ``sources``: tables, CSV folders, directory listings and PDF files;
- ``functions``: per-row helpers (word tokens, splitting, embedders, chat
  models) and JVM-side column functions;
- ``operators``: DataFrame-in, DataFrame-out steps (chunking, embedding,
  vector index upkeep, nearest-neighbour search, prompts and generation);
- ``plans``: end-to-end jobs composed from the operators;
- ``streaming``: the same jobs run incrementally on Structured Streaming.
"""
