"""shelfcast: retail demand analytics on Spark.

Turns a point-of-sale feed, footfall counters, a promotion calendar, store
events and stock counts into store-day and product-day tables; validates and
profiles them; derives calendar, lag, rolling and encoded features; and trains,
tunes and scores demand models on chronological splits.  Every operator is a
``DataFrame -> DataFrame`` function that runs as ordinary Spark jobs.
"""

__version__ = "0.1.0"
