"""tillcast: retail sales forecasting as Spark DataFrame jobs.

The package turns till lines or exported feature documents into clean daily
and weekly series per store and SKU, derives calendar, holiday, promotion and
price covariates, holds out the end of each series, fits gradient-boosted tree
models with Spark MLlib and answers batches of forecast requests with recent
history plus a multi-step forecast in whole units.

Layout:

* ``functions``  column expressions (key normalisation, calendar, rounding)
* ``sources``    readers and writers with explicit schemas
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs over a folder of input tables
* ``streaming``  Structured Streaming jobs that keep tables current
"""

__version__ = "0.1.0"
