"""spendcast: train, score and monitor retail spend-regression models on Spark.

The package is organised by what a piece of code works on:

- ``sources``   reading the input tables and writing result tables;
- ``functions`` column expressions (lenient numbers, UTC days, drift rules);
- ``operators`` DataFrame -> DataFrame building blocks (cleaning, splitting,
  features, models, statistics, drift, run registry);
- ``plans``     named reports over a folder of tables, one function per report;
- ``jobs``      end-to-end batch jobs that write tables and models;
- ``streaming`` Structured Streaming versions of scoring and monitoring.

Everything runs as Spark plans; only fitted state (fill values, vocabularies,
coefficients) and one-row results ever reach the Spark driver.
"""

__all__ = ["spec"]
