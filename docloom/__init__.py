"""docloom: turn collections of schemaless documents into queryable Spark tables.

The package is organised by what each part does:

- ``sources``   read export lines, Extended JSON documents and Parquet tables
- ``functions`` Column-expression helpers (text normalisation, JSON kinds)
- ``operators`` DataFrame-in, DataFrame-out transformations and reports
- ``plans``     multi-step jobs with side effects: publish, stage, preview,
                verify, SQL checks, merges and the end-to-end ingest
- ``streaming`` Structured Streaming versions of the change and export loads
- ``jobs``      entry points taking ``(spark, data_dir)`` that read the
                project's tables from ``data_dir`` and run one report
"""

__version__ = "0.1.0"
