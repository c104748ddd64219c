"""connscope: Spark-native cleaning, scoring and reporting for network connection records.

The library turns raw, landed connection records (text exactly as delivered) into a
cleaned and scored table, then answers dashboard and report questions over it. Every
step is a DataFrame transformation built from Spark's own expressions.
"""

__version__ = "0.1.0"
