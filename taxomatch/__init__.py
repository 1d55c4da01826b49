"""taxomatch: match patents to trademark designated goods on Spark.

Records are cleaned, their IPC codes are mapped through a crosswalk to KSIC
prefixes, the prefixes select candidate goods from a catalog, and candidates
are ranked by the cosine similarity of text embeddings. Every step is a
DataFrame job over whole tables.
"""

__version__ = "0.1.0"
