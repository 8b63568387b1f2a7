"""ledgerlens: exploratory and product analytics on Spark DataFrames.

The package is organised in layers:

* ``sources``   -- typed readers for the study tables (Parquet, CSV).
* ``functions`` -- column expressions: rounding rules, text normalisation,
  safe ratios, calendar parts, labelled bands.
* ``operators`` -- reusable DataFrame -> DataFrame analytics (audits,
  shares, exact quantiles, outliers, de-duplication, trends, association).
* ``plans``     -- the ready-made studies (game economy, real estate, job
  market, ticket sales, food service) composed from the operators.
* ``streaming`` -- an incremental, Structured Streaming form of the ticket
  revenue report for order files that keep arriving.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
