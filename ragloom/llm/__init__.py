"""Preparing a text corpus for language-model training.

Each module holds one operator that takes and returns DataFrames:

- ``maxent_lm``: score texts with a hashed maximum-entropy language model;
- ``language_crf``: label the words of mixed-language texts, and the texts;
- ``packed_tokens``: token ids in bit-packed files with random access;
- ``mixing``: repeat documents so that sources reach target weights;
- ``license_scan``: find license notices and texts inside documents;
- ``quality_votes``: combine noisy quality rules into one probability;
- ``severity``: grade the toxicity of texts;
- ``decontaminate``: find benchmark passages inside documents;
- ``shard_table``: place documents on shards in constant time;
- ``near_duplicates``: group documents that are copies or nearly so.

``words`` holds what they share: splitting texts into words and hashing
them in numpy.
"""
