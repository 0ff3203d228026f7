"""curata: regulation documents from raw events to trusted tables and cited answers, on Spark.

The library validates messages against a record contract, keeps rejected records with
their reasons, builds bronze, silver and gold tables with keyed upserts and schema
enforcement, gates downstream work on data-quality rules, records stage runs as lineage
events, and answers whole tables of questions by hybrid keyword and vector search.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL expressions,
so Catalyst plans it and it scales with the cluster.  Sub-packages:

- ``functions``: column expressions (JSON decoding, text splitting, tokens, instants).
- ``sources``: readers and writers (topics, dropped files, landing lines, tables).
- ``operators``: contract, upsert, curation, quality, search, vectors, lineage.
- ``plans``: whole jobs that chain operators and write their outputs.
- ``streaming``: Structured Streaming versions of the ingest and upsert jobs.
"""

__version__ = "0.1.0"
