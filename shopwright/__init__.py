"""Retail warehouse jobs on PySpark.

The package turns the raw datasets of an online shop (relational extracts, document
collections, a campaign CSV and cart-activity workbooks) into curated Parquet datasets and a
typed dimensional warehouse, audits the warehouse keys, and answers sales, marketing,
customer and operations questions over it. Every job is a function of a ``SparkSession``
and paths, built from DataFrame operations so that Catalyst plans and distributes the work.

Layout:

* ``functions`` - column rules (time parsing, money, gender, age bands, shipping).
* ``operators`` - reusable DataFrame steps (cleaning, de-duplication, dimension joins,
  surrogate keys, bounded broadcasts).
* ``sources`` - readers for the raw zone and for the shop's source formats, and staging.
* ``plans`` - curated tables, warehouse load, audits, reports and analytics.
* ``streaming`` - Structured Streaming versions of the click and cart jobs.

``python -m shopwright list`` shows every job; ``python -m shopwright run <job> --raw <folder>
--out <folder>`` runs one and writes its result as Parquet.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
