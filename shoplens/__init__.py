"""shoplens: monthly reporting for a franchise network of grocery shops, on Spark.

The package turns three inputs -- the shop registry, line-level sales as shops
deliver them, and the month's promotion definitions -- into the reports that
headquarters, each regional company and each franchisee receive: network growth,
active shops and their format mix, priced sales lines with anomalies split off,
daily turnover, reporting completeness, shop rankings and a promotion audit.

Every report is a lazy DataFrame transformation built from Spark SQL
expressions; I/O happens only at the edges (``shoplens.sources`` reads,
``shoplens.plans.reports`` writes).
"""

__version__ = "0.1.0"
