"""starmart: dimensional ETL and sales reporting on Apache Spark.

Raw pet-shop sales text is typed, normalised into a snowflake warehouse
(nine dimensions and a sales fact with deterministic keys), validated and
published, then aggregated into reporting marts, top-k lists, roll-ups and
data-quality reports. See ``starmart.plans`` for the ready-made reports and
jobs, and ``starmart.operators`` for the DataFrame building blocks.
"""

__version__ = "0.1.0"
