"""Word-frequency analysis of large text corpora on Spark.

The package reads text (files, compressed files or any text column of a
table), splits it into lines and space-separated tokens, counts the tokens
directly or through mergeable partial counts, and writes sorted, sharded and
optionally compressed ``word<TAB>count`` results. It also reports, as
tables, how much pre-aggregation saves, how evenly words spread over shards
and where the time of recorded word-count jobs went.

Subpackages:

* ``functions`` - column expressions (line split, tokenizer, byte hash);
* ``sources`` - table and file readers;
* ``operators`` - DataFrame-to-DataFrame building blocks;
* ``plans`` - end-to-end jobs and reports built from the operators;
* ``streaming`` - Structured Streaming versions of the word count.
"""
