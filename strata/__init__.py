"""strata: a layered order-warehouse build, its data checks and its health reports on Spark.

Raw customer, order, line-item and part feeds are read with their declared types (bronze),
cleaned and conformed (silver) and aggregated into marts (gold). Declared data checks run as
distributed jobs that return failing rows or failure counts, and the build's own run history
feeds three health reports. Everything is a plain DataFrame function so Catalyst can optimize
across layers; reads and writes live at the edges (``strata.sources``).
"""

__version__ = "0.1.0"
