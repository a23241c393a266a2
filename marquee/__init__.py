"""marquee: Spark-native data engine for a movie recommender.

The package turns raw catalog, rating and live-event tables into cleaned
catalogs, item and user vectors, labelled and versioned training sets,
online state tables, dataset profiles and top-k candidate lists.

Layout:
  functions/  column expressions (text cleaning, JSON lists, vectors, hashes, times)
  sources/    declared schemas, table readers, versioned dataset writers
  operators/  DataFrame -> DataFrame operators grouped by domain
  plans/      whole jobs: one function per job taking (spark, data_dir)
  streaming/  Structured Streaming forms of the event jobs
"""

__version__ = "0.1.0"
