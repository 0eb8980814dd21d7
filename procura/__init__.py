"""procura: procure-to-pay analytics on Spark.

Three-way matching of purchase orders, goods receipts and supplier invoices
across many companies at once, plus the journal and captured-invoice reports
and the data-quality, history and streaming jobs around them.  Every report
is a function from DataFrames (and typed parameters) to a lazy DataFrame made
of built-in Spark operators.
"""

__version__ = "0.1.0"
