"""bookingpulse: booking-conversion analytics on Apache Spark.

The library cleans flight-booking attempts, measures conversion by segment,
tests every route against the baseline of its main origin country with an
exact binomial test, turns the findings into lost-booking estimates, a health
score, an incident log and a report, and trains a conversion classifier and an
isolation forest. Every operator is a ``DataFrame -> DataFrame`` function, so
Catalyst plans the work and nothing but finished, small results reaches the
driver.
"""

__all__ = ["schema"]
