"""shelfline: product-catalog data work on Spark.

The library turns stored web responses of online shops (HTML and JSON pages
that were captured earlier) into a clean product catalog.  Every job is a
plain function from DataFrames to a DataFrame, so Catalyst sees one logical
plan per job and can prune columns, push filters into the Parquet scan and
pick join strategies itself.

Sub-packages:

* ``sources``   - readers with explicit schemas (captures, shops, catalog tables, seeds)
* ``functions`` - column expressions (prices, text, URLs, request ids)
* ``operators`` - page-to-row operators (HTML elements, menus, listings, specs, links)
* ``plans``     - end-to-end jobs per shop and for the whole catalog
* ``sinks``     - catalog, database and image writers
* ``streaming`` - incremental jobs on Structured Streaming
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
