"""pedalflow: bike-share trip analytics on Spark DataFrames.

Raw trip exports and the station registry go through key repair into a star
schema (station and date dimensions, trip fact), from which the analytics
tables, dashboard metrics, data-quality suites and the incremental feed jobs
are computed.  Operators take and return lazy DataFrames; jobs in
``pedalflow.plans`` wire them to a folder of raw inputs.
"""
