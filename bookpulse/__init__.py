"""bookpulse: a Spark-native book-review lakehouse.

Raw review dumps and a JSON-lines review feed land in a Bronze layer, are
typed and filtered into Silver, and are aggregated into three Gold marts
(per product, per product and month, per reviewer).  Dashboard answers,
data-quality checks, feed batching, streaming ingestion and review mining
all run as Spark DataFrame jobs over those layers.

Modules:
  functions  column expressions shared by every layer (parsing, rounding)
  sources    readers and writers (TSV, JSON lines, Parquet, batches, views)
  operators  DataFrame -> DataFrame transforms (cleaning, marts, insights,
             quality checks, analytics, sketches, graph, text, learning)
  plans      end-to-end jobs over a folder of input tables
  streaming  Structured Streaming jobs over the review feed
"""

__version__ = "0.1.0"
