"""cargolens: shipment analytics on Spark.

Cleans raw shipment exports into an order fact, models it as a star schema,
and computes delivery, margin and time-comparison KPIs as DataFrame
operators. Every operator takes and returns DataFrames; nothing is
collected to the driver.
"""

__version__ = "0.1.0"
