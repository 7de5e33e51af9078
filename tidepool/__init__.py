"""tidepool: behavioural analytics on Spark.

Composable DataFrame operators for social-post audiences, product usage,
purchase intent, campaign impact, segmentation, churn, label networks,
sales notes and data-quality audits.  ``tidepool.operators`` holds the
DataFrame-to-DataFrame operators, ``tidepool.plans`` the jobs that read a
folder of input tables and compose them, ``tidepool.streaming`` the
incremental versions, ``tidepool.sources`` readers and writers and
``tidepool.functions`` shared column expressions.
"""

__version__ = "0.1.0"
