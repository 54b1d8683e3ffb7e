"""quire: book-corpus analytics on Spark.

Raw text dumps land as lines; quire cuts them into books, normalises the
text, computes word and sentence statistics, fits a topic model, assigns a
keyword genre and writes chart-ready report tables. Every step is a
DataFrame or MLlib operation, so the same code runs on a laptop and on a
cluster.
"""

__version__ = "0.1.0"
