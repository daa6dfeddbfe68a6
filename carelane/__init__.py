"""carelane: back-office analytics for appointment-based clinics on Apache Spark.

The package turns tables of patients, providers, appointments and payments into
daily KPIs, data-quality findings, a ranked callback list, reminder messages and
a cancellation-risk model. Every operator is a function from DataFrames to a
DataFrame; reading and writing happen only in ``carelane.sources`` and the jobs
in ``carelane.plans`` and ``carelane.streaming``.
"""

__version__ = "0.1.0"
