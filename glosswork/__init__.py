"""glosswork: Spark jobs that build a labelled sign-language video dataset.

The package turns crawled dictionary pages, per-category backup lines,
headword pages, an autocomplete vocabulary and decoded video frames into
clean tables: sign records, a gloss dictionary, a labelled manifest,
vocabulary harvests and fixed-length frame windows ready for a video model.

Layout:
  functions/  Column builders (text folding, URL glosses, HTML extraction)
  sources/    table readers and file sinks
  operators/  DataFrame -> DataFrame transformations
  plans/      whole jobs over a folder of input tables, one per query
  streaming/  Structured Streaming versions of the ingest and window jobs
"""

__version__ = "0.1.0"
