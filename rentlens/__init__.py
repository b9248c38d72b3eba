"""rentlens: rental-listing analytics as Spark DataFrame transformations.

The library turns crawled result pages into listing rows, cleans scraped
prices, and summarises rents per district.  Every public function either maps
Columns to Columns (``rentlens.functions``) or DataFrames to DataFrames
(``rentlens.operators``); whole jobs that read a folder of tables live in
``rentlens.plans`` and continuous variants in ``rentlens.streaming``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
