"""tablescrub: label repair and numeric outlier detection for large tables on Spark.

The library is a set of DataFrame functions. Label repair groups the distinct values
of a text column by edit distance, clusters them transitively and proposes one
spelling per cluster. Outlier detection applies interquartile fences to measures,
either directly or to each row's distance from its K-means centre. Everything runs
as Spark SQL / MLlib plans: no row-at-a-time Python, nothing whole on the driver.
"""

__version__ = "0.1.0"
