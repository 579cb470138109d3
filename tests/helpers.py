"""Small hand-made marketplace tables for edge-case tests (all values made up)."""

from marketlens.operators.cleaning import clean_table
from marketlens.schemas import RAW_SCHEMAS


def table(spark, name, rows):
    """A raw table of ``name`` from tuples in its declared column order."""
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def cleaned_table(spark, name, rows):
    return clean_table(name, table(spark, name, rows))


def order(oid, status="delivered", purchase="2022-01-01 00:00:00", approved=None, carrier=None, arrival=None,
          estimate="2022-01-20 00:00:00", customer=None):
    return (oid, customer or f"c{oid}", status, purchase, approved, carrier, arrival, estimate)


def line(oid, item, product="p1", seller="s1", price=10.0, freight=0.0):
    return (oid, item, product, seller, "2022-01-02 00:00:00", price, freight)
