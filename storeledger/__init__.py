"""storeledger: marketplace sales and profit reports on Spark.

Daily order exports of many stores land in a folder; this package classifies
them, conforms their cells, prices them against a margin catalog, applies
date-ranged promotion rules and reports revenue, refunds, margin, advertising
ratio and net profit per store, day and product option, in batch or as the
files arrive.
"""

__version__ = "0.1.0"
