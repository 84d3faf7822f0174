"""claimcast: Spark jobs for health-insurance policy and claim analytics.

The package cleans and types policy and claim files, summarises claim
experience per policy, per month and per segment, builds monthly time-series
features, trains MLlib regression models and produces recursive multi-month
forecasts of claim frequency, severity and total cost.

Layout:

* ``sources``    typed readers and writers for the policy and claim files
* ``functions``  column expressions (dates, stays, flags, codes, rounding)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs: one function of (spark, data folder) per report
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
