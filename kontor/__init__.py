"""kontor: Spark jobs that turn legacy mail-order extracts into analytics tables.

The package reads dBASE source files, legacy semicolon CSV in code page 850,
shop feeds and the product-group workbook; repairs identifiers and dates;
builds the invoice fact table; and keeps replicas current through snapshot
diffs, upserts, partition reloads, reconciliation and checkpointed streams.

Layout:
    functions  Column expressions (text repair, dates, code pages).
    operators  DataFrame-to-DataFrame building blocks (dedup, change capture,
               similarity, graph components, numbering).
    sources    Readers and writers (tables, feeds, workbook, DBF, CSV 850).
    plans      The jobs themselves, each a function of (spark, data_dir).
    streaming  Structured Streaming jobs over arriving change files.
"""

__version__ = "0.1.0"
