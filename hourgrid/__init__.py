"""hourgrid: demand analytics on time-stamped trip records, built on Spark.

The library turns raw trip tables into gap-free hourly (and weekly, monthly,
quarterly) demand series, cleans them of repeats, nulls and outliers, profiles
their quality and distribution, and computes trend, stationarity,
autocorrelation and rolling statistics for one series or many at once.

Every operator is a lazy ``DataFrame -> DataFrame`` function; the jobs in
``hourgrid.plans`` compose them over the trip, feed and zone tables.
"""

__version__ = "0.1.0"
