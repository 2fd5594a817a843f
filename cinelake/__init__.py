"""cinelake: Spark-native batch and streaming jobs for catalogues of rated movies.

The package turns five raw catalogue feeds (metadata, ratings, reviews, tags and
tag links) and the two inputs of a paged API extraction (queue deliveries of page
ranges and the log of fetched pages) into cleaned silver tables, gold rating
analyses and reports.  Every job is a DataFrame plan that Spark optimises and
distributes; Python runs only inside Arrow-batched tasks where no built-in
expression fits.

Layout:

* ``functions``  - column expressions (year extraction, name splitting, buckets...)
* ``sources``    - raw feed readers, table writes, schema checks, catalog registration
* ``operators``  - DataFrame -> DataFrame transforms (cleaning, analytics, reports,
                   extraction, sketches, graph and model fitting)
* ``streaming``  - Structured Streaming versions of the ingest and rating jobs
* ``plans``      - runnable jobs taking ``(spark, raw_folder)``; each reads the raw
                   feeds, runs its operators and returns the result DataFrame
"""

__version__ = "0.1.0"
