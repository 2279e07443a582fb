"""salewise: batch and streaming analytics for retail sale events on Apache Spark.

Sale events arrive as JSON messages on a topic (or as exported JSON-array files). Two
independent paths consume them:

* the event path keeps six running reports (totals, by category, state, city, customer
  e-mail and card company) using each event's own prices;
* the warehouse path normalises events into categories, products, customers and sale
  facts (first event wins for every attribute) and reports over that warehouse.

Everything is expressed with built-in DataFrame / Spark SQL / Structured Streaming
operators so Catalyst can prune, push down and plan the work.
"""

__all__ = ["schemas"]
